"""Forecast daily referral volume for the coming weeks.

The forecast is the product of a trend, weekday seasonality and the source's share. Trend and
seasonality are fitted on all sources combined, because daily counts for a single source are low.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchline.operators.frames import filter_without_pushdown, union_all
from vouchline.schema import DRAFT_TRANSACTION, LEAD, REFERRALS, SIGN_UP
from vouchline.sources.exports import read_usable

SOURCES = (SIGN_UP, DRAFT_TRANSACTION, LEAD)
TRAIN_FROM = date(2024, 7, 1)
FORECAST_FROM = date(2025, 11, 3)
FORECAST_DAYS = 28
# Half-life of the exponential recency weights used to fit the trend and the source shares.
HALF_LIFE_DAYS = 90


def count_daily_volumes(
    referrals: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Count distinct referrals per source and UTC day in a date range, filling missing days with 0."""
    day = F.col("referral_at").cast("date").alias("referral_day")
    referral_days = referrals.select("referral_source", day, "referral_id")
    calendar = (
        referrals.sparkSession.range(1, numPartitions=1)
        .select(
            F.explode(F.sequence(F.lit(first_day), F.lit(last_day))).alias(
                "referral_day"
            )
        )
        .withColumn("referral_source", F.explode(F.lit(list(SOURCES))))
    )
    in_scope = F.col("referral_source").isin(*SOURCES) & F.col("referral_day").between(
        first_day, last_day
    )
    return (
        union_all([filter_without_pushdown(referral_days, in_scope), calendar])
        .groupBy("referral_source", "referral_day")
        .agg(F.count_distinct("referral_id").alias("actual_referrals"))
    )


def forecast_volumes(volumes: DataFrame, forecast_from: date) -> DataFrame:
    """Forecast the output of ``count_daily_volumes`` starting at ``forecast_from``, training only on earlier days.

    The trend is a weighted least-squares fit to the seasonally adjusted volumes, with recent days and
    high-volume weekdays weighted most. The input has one row per source and day, so the windows
    stay small regardless of the number of referrals.
    """
    column_exprs = {
        "past": "if(day < 0, actual_referrals, NULL)",
        "recency": f"if(day < 0, pow(2, day / {HALF_LIFE_DAYS}), NULL)",
        "weekday_factor": "try_divide(avg(past) OVER (PARTITION BY pmod(day, 7)), avg(past) OVER ())",
        "source_factor": """try_divide(
            avg(recency * past) OVER (PARTITION BY referral_source), avg(recency * past) OVER ())""",
        "level": "try_divide(past, weekday_factor)",
        "weight": "try_divide(recency * weekday_factor, sum(recency * weekday_factor) OVER ())",
        "offset": "day - sum(weight * day) OVER ()",
        "slope": "try_divide(sum(weight * offset * level) OVER (), sum(weight * pow(offset, 2)) OVER ())",
        "trend": "sum(weight * level) OVER () + coalesce(slope, 0) * offset",
        "forecast_referrals": "round(greatest(trend * weekday_factor * source_factor, 0), 6)",
    }
    daily_df = volumes.withColumn(
        "day", F.datediff("referral_day", F.lit(forecast_from))
    )
    for name, expr in column_exprs.items():
        daily_df = daily_df.withColumn(name, F.expr(expr))
    return daily_df.filter("day >= 0").select(*volumes.columns, "forecast_referrals")


def forecast_daily_referrals(
    spark: SparkSession,
    data_dir: str,
    train_from: date = TRAIN_FROM,
    forecast_from: date = FORECAST_FROM,
    horizon_days: int = FORECAST_DAYS,
) -> DataFrame:
    """Return forecast and actual daily referrals per source, over four weeks by default."""
    referrals = read_usable(spark, data_dir, REFERRALS)
    last_day = forecast_from + timedelta(days=horizon_days - 1)
    return forecast_volumes(
        count_daily_volumes(referrals, train_from, last_day), forecast_from
    )
