"""Approximate payment lag quantiles and referral programme reach."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vouchline.functions.clock import seconds_between
from vouchline.operators.frames import alias_columns, union_all
from vouchline.operators.joins import find_fan_out_keys, join, skew_join, semi_join
from vouchline.operators.sequences import add_sequence_columns
from vouchline.plans.estimates.exports import DISTINCT_SKETCH_BITS
from vouchline.schema import PAID, PAYMENTS, REFERRALS
from vouchline.sources.exports import read_tables, read_usable
from vouchline.sources.scratch import ScratchTable, materialize

LAG_QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
RECENT_DAYS = 30

_KEY = "transaction_id"
_IDENTITY = ["referral_source", "referral_id", "referral_at"]
# Downsampling payments and merging sketches add a combined relative rank error of at most 3 / _GRID_POINTS.
_GRID_POINTS = 1000


def estimate_lags(referrals: DataFrame, payments: DataFrame) -> DataFrame:
    """Estimate quantiles of the referral-to-payment lag in seconds per source, including negative lags."""
    referral_transactions = referrals.select(*_IDENTITY, _KEY).filter(F.isnotnull(_KEY))
    paid_df = (
        payments.filter(F.col("transaction_status") == PAID)
        .select(_KEY, "transaction_at")
        .distinct()
    )
    fan_out_keys = find_fan_out_keys(paid_df, [_KEY])
    if fan_out_keys.count:
        return _weighted_quantiles(
            _lags_with_shared_ids(referral_transactions, paid_df, fan_out_keys)
        )
    quantiles = F.percentile_approx(
        _lag(), list(LAG_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        join(referral_transactions, paid_df, _KEY, "inner")
        .select(*_IDENTITY, "transaction_at")
        .distinct()
        .groupBy("referral_source")
        .agg(
            F.count("*").alias("lag_count"),
            *(quantiles[index].alias(name) for index, name in enumerate(LAG_QUANTILES)),
        )
    )


def _lags_with_shared_ids(
    referrals: DataFrame, paid_df: DataFrame, fan_out_keys: ScratchTable
) -> DataFrame:
    """Return referral-payment pairs that each represent ``stride`` lags, with ``lags`` summing to the exact count.

    Only referrals with multiple transaction ids can match a payment time twice, so only those skip downsampling.
    """
    referrals = materialize(semi_join(referrals.distinct(), paid_df, _KEY))
    multi_id_keys = materialize(
        referrals.groupBy(*_IDENTITY).count().filter("count > 1")
    )
    multi_id_df, single_id_df = (
        join(referrals, multi_id_keys, _IDENTITY, how) for how in ("semi", "anti")
    )
    unit_weights = {"stride": F.lit(1), "lags": F.lit(1)}
    exact_pairs = (
        skew_join(multi_id_df, paid_df, _KEY, "inner", fanning=fan_out_keys)
        .drop(_KEY)
        .distinct()
    )
    hot_payments, other_payments = (
        join(paid_df, fan_out_keys.rows, _KEY, how) for how in ("semi", "anti")
    )
    sampled_df = materialize(
        _downsample_payments(hot_payments).unionByName(
            other_payments.withColumns(unit_weights)
        )
    )
    return union_all(
        [
            exact_pairs.withColumns(unit_weights),
            skew_join(single_id_df, sampled_df, _KEY, "inner"),
        ]
    )


def _downsample_payments(paid_df: DataFrame) -> DataFrame:
    """Sample one in every ``stride`` payments in time order, keeping at most ``_GRID_POINTS`` per transaction id."""
    numbered_df = add_sequence_columns(paid_df, _KEY, ["transaction_at"], crowded=True)
    totals = numbered_df.filter("is_last").selectExpr(
        _KEY,
        "run_no AS total",
        f"shiftleft(1L, int(greatest(ceil(log2(run_no / {_GRID_POINTS})), 0))) AS stride",
    )
    sampled_df = join(numbered_df, totals, _KEY, "inner").filter(
        "(run_no - 1) % stride = stride DIV 2"
    )
    return sampled_df.selectExpr(
        _KEY, "transaction_at", "stride", "if(run_no <= stride, total, 0) AS lags"
    )


def _weighted_quantiles(pairs: DataFrame) -> DataFrame:
    """Compute an evenly spaced quantile grid per source and stride, then merge each source's grids by weight."""
    percentiles = F.expr(
        f"array({', '.join(f'{(point + 0.5) / _GRID_POINTS}D' for point in range(_GRID_POINTS))})"
    )
    grids = pairs.groupBy("referral_source", "stride").agg(
        *alias_columns(
            weight="sum(lags)",
            points=F.percentile_approx(_lag(), percentiles, QUANTILE_ACCURACY),
        )
    )
    source_window = Window.partitionBy("referral_source")
    weight_sum = F.expr("sum(double(weight))")
    points = grids.select(
        "referral_source", "weight", F.posexplode("points").alias("point", "lag")
    )
    return (
        points.withColumn(
            "share",
            weight_sum.over(source_window.orderBy("lag"))
            / weight_sum.over(source_window),
        )
        .groupBy("referral_source")
        .agg(
            F.expr("sum(if(point = 0, weight, 0)) AS lag_count"),
            *alias_columns(
                **{
                    name: f"min(if(share >= {q}, lag, NULL))"
                    for name, q in LAG_QUANTILES.items()
                }
            ),
        )
    )


def _lag() -> Column:
    return seconds_between(F.col("referral_at"), F.col("transaction_at")).cast("double")


def estimate_reach(referrals: DataFrame) -> DataFrame:
    """Estimate daily, rolling 30-day and cumulative distinct counts of referee phones.

    Rows are pre-aggregated to one HyperLogLog sketch per day, so the windows only merge sketches.
    """
    daily_sketches = (
        referrals.filter("referee_phone IS NOT NULL")
        .groupBy(F.col("referral_at").cast("date").alias("referral_day"))
        .agg(F.hll_sketch_agg("referee_phone", DISTINCT_SKETCH_BITS).alias("phones"))
    )
    date_window = Window.orderBy(F.unix_date("referral_day"))
    sketch_union = F.hll_union_agg("phones")
    return daily_sketches.select(
        "referral_day",
        *alias_columns(
            reach_day=F.hll_sketch_estimate("phones"),
            reach_30_days=F.hll_sketch_estimate(
                sketch_union.over(date_window.rangeBetween(1 - RECENT_DAYS, 0))
            ),
            reach_total=F.hll_sketch_estimate(sketch_union.over(date_window)),
        ),
    )


def approx_payment_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of the time from referral to payment, by source."""
    tables = read_tables(spark, data_dir, REFERRALS, PAYMENTS)
    return estimate_lags(tables.usable(REFERRALS), tables.usable(PAYMENTS))


def approx_referee_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the programme's daily, rolling 30-day and cumulative distinct referees."""
    return estimate_reach(read_usable(spark, data_dir, REFERRALS))
