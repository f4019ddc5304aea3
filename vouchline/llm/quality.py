"""Rule-based quality filtering for documents and the hosts that publish them.

If most of a host's documents fail the rules, its other documents are rejected too. Small samples give
noisy estimates, so each host's failure rate is shrunk towards a beta prior fitted across all hosts.
Only built-in Spark functions are used, and the texts are read once and never shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vouchline.llm.corpus import (
    NON_WHITESPACE_PATTERN,
    evaluate_once,
    row_key,
    split_on_whitespace,
    text_or_empty,
    exclude_documents,
)
from vouchline.operators.frames import alias_columns
from vouchline.operators.joins import join
from vouchline.sources.scratch import materialize


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for rejecting documents and hosts."""

    min_words: int = 20
    repeat_window: int = 8
    max_repeated_percent: int = 30
    max_symbols_per_word: float = 0.25
    max_duplicate_line_share: float = 0.5
    max_mean_word_length: float = 20.0
    max_capital_share: float = 0.4
    max_host_failure_rate: float = 0.5
    prior_weights: tuple[float, float] = (2.0, 200.0)
    """Minimum and maximum effective sample size of the prior, in documents."""


@dataclass(frozen=True)
class BetaPrior:
    """Beta prior on host failure rates, with pseudo-counts of ``alpha`` failures and ``beta`` passes."""

    alpha: float
    beta: float


def evaluate_quality(
    docs: DataFrame, host: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each document's ``compute_document_signals`` output, host evaluation and ``kept`` flag.

    A document is kept if it passes every rule and its host is not rejected. Null or empty text has no words
    and fails. Documents with a null host skip the host check. Duplicate rows are counted and returned
    separately, IDs may be null, other columns are ignored, and empty input returns no rows.
    """
    signals = materialize(compute_document_signals(docs, host, rules))
    evaluated = join(
        signals, evaluate_hosts(signals, rules), "host", scatter_by="row_key"
    )
    is_rejected = F.coalesce("host_rejected", F.lit(False))
    return evaluated.withColumns(
        {
            "host_rejected": is_rejected,
            "kept": (F.size("failed_rules") == 0) & ~is_rejected,
        }
    )


def keep_good_documents(
    docs: DataFrame, host: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Filter to the rows that pass ``evaluate_quality``, preserving all columns."""
    return exclude_documents(
        docs, evaluate_quality(docs, host, rules).filter("NOT kept"), host
    )


def compute_document_signals(
    docs: DataFrame, host: str, rules: QualityRules
) -> DataFrame:
    """Compute each document's counts and ``failed_rules``. ``base_failed`` means too short or repetitive."""
    text, words = F.col("text"), F.col("words")
    tokenized = docs.select(
        "doc_id",
        row_key(host),
        *alias_columns(
            host=F.col(host).cast("string"),
            text=text_or_empty(),
            words=split_on_whitespace(text_or_empty()),
        ),
        F.filter(
            F.split(text_or_empty(), "\n"),
            lambda line: line.rlike(NON_WHITESPACE_PATTERN),
        ).alias("lines"),
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(words, rules.repeat_window),
    }
    signals = tokenized.select(
        "doc_id",
        "row_key",
        "host",
        *(col.cast("long").alias(name) for name, col in counts.items()),
    )
    failures = _build_failure_conditions(rules)
    return signals.withColumns(
        {
            "base_failed": failures["too_short"] | failures["repetitive"],
            "failed_rules": F.array_compact(
                F.array(
                    *(F.when(condition, name) for name, condition in failures.items())
                )
            ),
        }
    )


def evaluate_hosts(signals: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute each host's document and failure counts, smoothed ``host_failure_rate`` and ``host_rejected``.

    Both the raw and smoothed rates must exceed the threshold, so a host is never rejected solely because
    other hosts raise the prior. A rate equal to the threshold passes.
    """
    host_stats = materialize(
        signals.filter("host IS NOT NULL")
        .groupBy("host")
        .agg(
            *alias_columns(
                host_documents="count(*)",
                host_failures="count_if(size(failed_rules) > 0)",
            )
        )
    )
    prior = fit_beta_prior(host_stats, *rules.prior_weights)
    num_failures = F.col("host_failures")
    num_docs = F.col("host_documents")
    smoothed_rate = (num_failures + prior.alpha) / (num_docs + prior.alpha + prior.beta)
    is_rejected = (
        F.least(smoothed_rate, num_failures / num_docs) > rules.max_host_failure_rate
    )
    return host_stats.withColumns(
        {"host_failure_rate": smoothed_rate, "host_rejected": is_rejected}
    )


def fit_beta_prior(
    host_stats: DataFrame, min_weight: float, max_weight: float
) -> BetaPrior:
    """Fit a beta-binomial by the method of moments. Lower between-host variance gives a stronger prior."""
    rate = F.col("host_failures") / F.col("host_documents")
    mean, variance, mean_inverse_size = host_stats.agg(
        F.avg(rate), F.var_pop(rate), F.expr("avg(1 / host_documents)")
    ).first()
    if mean is None:
        return BetaPrior(min_weight / 2, min_weight / 2)
    bernoulli_var = mean * (1 - mean)
    between_host_var = variance - bernoulli_var * mean_inverse_size
    weight = (
        bernoulli_var * (1 - mean_inverse_size) / between_host_var - 1
        if between_host_var > 1e-12
        else max_weight
    )
    weight = min(max(weight, min_weight), max_weight)
    return BetaPrior(mean * weight, (1 - mean) * weight)


def _build_failure_conditions(rules: QualityRules) -> dict[str, Column]:
    n_words = F.col("n_words")
    word_chars = F.col("word_chars")
    return {
        "too_short": n_words < rules.min_words,
        "repetitive": 100 * F.col("n_repeat_words")
        > rules.max_repeated_percent * n_words,
        "symbols": F.col("n_symbols") > rules.max_symbols_per_word * n_words,
        "duplicate_lines": F.col("n_dup_lines")
        > rules.max_duplicate_line_share * F.col("n_lines"),
        "long_words": word_chars > rules.max_mean_word_length * n_words,
        "capitals": F.col("n_capitals") > rules.max_capital_share * word_chars,
    }


def _count_repeated_words(words: Column, ngram_size: int) -> Column:
    """Count the words covered by n-grams of length ``ngram_size`` that occur more than once."""

    def count_covered(starts: Column) -> Column:
        next_starts = F.slice(starts, 2, F.size(starts))
        lengths = F.zip_with(
            starts,
            next_starts,
            lambda start, next_start: F.least(next_start - start, F.lit(ngram_size)),
        )
        return F.aggregate(lengths, F.lit(0), lambda acc, length: acc + length)

    def find_repeated_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, idx: Column) -> Column:
            return entry.window.isin(
                F.get(sorted_ngrams, idx - 1).window,
                F.get(sorted_ngrams, idx + 1).window,
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate).start)

    def count_repeated(ngrams: Column) -> Column:
        indexed = F.transform(
            ngrams,
            lambda ngram, start: F.struct(*alias_columns(window=ngram, start=start)),
        )
        has_duplicates = F.size(F.array_distinct(ngrams)) < F.size(ngrams)
        return F.when(
            has_duplicates,
            evaluate_once(
                evaluate_once(F.sort_array(indexed), find_repeated_starts),
                count_covered,
            ),
        ).otherwise(0)

    ngrams = F.transform(
        F.sequence(F.lit(0), F.size(words) - ngram_size),
        lambda start: F.concat_ws(
            " ", *(words[start + offset] for offset in range(ngram_size))
        ),
    )
    return F.when(
        F.size(words) > ngram_size, evaluate_once(ngrams, count_repeated)
    ).otherwise(0)
