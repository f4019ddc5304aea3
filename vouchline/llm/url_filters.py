"""Evaluate web captures against the blocklists and allowlists in effect when each page was fetched.

A list is a changelog of timestamped entries for *targets*. A target is a domain, which also matches its
subdomains, with an optional path, which also matches its subpaths: ``example.com`` or ``example.com/ads``.
Entries are converted to validity intervals, and an as-of join finds the interval active at fetch time.

Only built-in Spark functions are used. Captures are never joined to a target's full history, and a
skewed target is spread across many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vouchline.llm.corpus import evaluate_once
from vouchline.operators.frames import alias_columns
from vouchline.operators.joins import join, semi_join
from vouchline.operators.sequences import as_of_join, add_next_event_time
from vouchline.sources.scratch import materialize

# In ascending order of precedence, for entries with the same target and timestamp.
ACTIONS = ("remove", "allow", "block")

# Optional scheme and user, then the host (group 1), a port, and the path (group 2).
_URL = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]]*\]|[^\s/?#:]*)[^/?#]*([^?#]*)"


def filter_urls(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add a ``blocked`` flag and the matching ``rule`` to each capture (``url``, ``fetched_at``).

    Among the intervals from ``build_validity_intervals`` active at fetch time, the longest domain takes
    precedence, then the longest path, so an allowed subdomain or path overrides a blocked domain.
    ``rule`` is that interval as a struct, or null if none matches, e.g. for a null or unparseable URL or
    a null timestamp. All rows are kept, including duplicates. Existing ``blocked`` and ``rule`` columns
    are replaced; all others are shuffled once, so drop large ones first. An empty list blocks nothing.
    """
    intervals = materialize(build_validity_intervals(entries))
    max_labels, max_segments = intervals.agg(F.max("labels"), F.max("segments")).first()
    keyed_captures = captures.select(
        F.struct("url", "fetched_at").alias("capture"), F.struct("*").alias("row")
    )
    lookups = (
        keyed_captures.select("capture")
        .distinct()
        .select(
            "capture",
            F.col("capture.fetched_at"),
            F.explode(
                _covering_targets(
                    F.col("capture.url"), max_labels or 1, max_segments or 0
                )
            ).alias("target"),
        )
    )
    matched = semi_join(lookups, intervals, "target")
    latest = as_of_join(
        matched, intervals, "target", at="fetched_at", since="valid_from"
    )
    active = latest.filter(
        "version IS NOT NULL AND coalesce(fetched_at < version.valid_until, true)"
    )
    most_specific = F.max_by("version", F.struct("version.labels", "version.segments"))
    rules = active.groupBy("capture").agg(
        most_specific.dropFields("labels", "segments").alias("rule")
    )
    flagged_row = (
        F.col("row")
        .withField("blocked", F.expr("rule.action <=> 'block'"))
        .withField("rule", F.col("rule"))
    )
    return (
        join(keyed_captures, rules, "capture")
        .select(flagged_row.alias("row"))
        .select("row.*")
    )


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert entries (``target``, ``action``, ``category``, ``listed_at``, ``expires_at``) to intervals.

    A ``block`` or ``allow`` applies from ``valid_from`` (inclusive) to ``valid_until`` (exclusive): the
    earlier of its expiry and the target's next entry, or null if there is neither. A ``remove`` only closes
    the previous interval. Ties are broken by ``ACTIONS`` precedence, then latest expiry, then greatest
    category. Entries without a host, a timestamp or a known action are ignored.
    """
    action = F.lower(F.trim("action"))
    labels = _host_labels(F.col("target"))
    segments = _path_segments(F.col("target"))
    rule_attributes = F.struct(
        F.array_position(F.lit(list(ACTIONS)), action).alias("force"),
        F.isnull("expires_at").alias("lasting"),
        "expires_at",
        "category",
        action.alias("action"),
    )
    parsed = entries.select(
        *alias_columns(
            target=_build_target(labels, segments),
            labels=F.size(labels),
            segments=F.size(segments),
        ),
        *alias_columns(valid_from="listed_at", terms=rule_attributes),
    ).filter("labels > 0 AND valid_from IS NOT NULL AND terms.force > 0")
    changes = materialize(
        parsed.groupBy("target", "labels", "segments", "valid_from").agg(
            F.max("terms").alias("terms")
        )
    )
    change_times = changes.selectExpr("target", "valid_from AS superseded_at")
    intervals = add_next_event_time(
        changes, change_times, "target", "valid_from", "superseded_at"
    ).selectExpr(
        "target",
        "terms.action",
        "terms.category",
        "valid_from",
        "least(terms.expires_at, superseded_at) AS valid_until",
        "labels",
        "segments",
    )
    return intervals.filter(
        "action <> 'remove' AND coalesce(valid_from < valid_until, true)"
    )


def url_host(url: Column) -> Column:
    """Extract the lowercase host of a URL, without user, port or trailing dot; null if it has none."""
    return F.nullif(F.array_join(_host_labels(url), "."), F.lit(""))


def _covering_targets(url: Column, max_labels: int, max_segments: int) -> Column:
    """Return all targets that match a URL, up to the longest domain and path present in the lists."""

    def build_targets(parts: Column) -> Column:
        def build_domain_targets(length: Column) -> Column:
            depths = F.sequence(
                F.lit(0), F.least(F.size(parts.segments), F.lit(max_segments))
            )
            domain = F.slice(parts.labels, -length, length)
            return F.transform(
                depths,
                lambda depth: _build_target(domain, F.slice(parts.segments, 1, depth)),
            )

        lengths = F.sequence(F.lit(1), F.least(F.size(parts.labels), F.lit(max_labels)))
        return F.when(
            F.size(parts.labels) > 0,
            F.flatten(F.transform(lengths, build_domain_targets)),
        )

    return evaluate_once(
        F.struct(
            *alias_columns(labels=_host_labels(url), segments=_path_segments(url))
        ),
        build_targets,
    )


def _build_target(labels: Column, segments: Column) -> Column:
    return F.concat_ws("/", F.array_join(labels, "."), segments)


def _host_labels(url: Column) -> Column:
    return F.array_remove(F.split(F.lower(F.regexp_extract(url, _URL, 1)), r"\."), "")


def _path_segments(url: Column) -> Column:
    path = F.rtrim(F.regexp_extract(url, _URL, 2), F.lit(" \t\r\n"))
    decoded = F.try_url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    return F.array_remove(F.split(F.coalesce(decoded, path), "/"), "")
