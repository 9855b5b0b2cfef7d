"""Point-in-time filtering of URL captures against blocklists and allowlists as of fetch time.

The lists are a changelog of timestamped entries with the columns

* ``list_name``: the name of the list, such as ``gambling``;
* ``pattern``: a domain, which also matches its subdomains, with an optional path, which also
  matches its subpaths: ``bet.example`` or ``forum.example/adult``;
* ``action``: ``block``, ``allow``, or ``remove`` to delete the pattern from the list;
* ``effective_at`` and ``expires_at``: timestamps, where null means unbounded.

A *rule* is a pattern on one list. Its entries are converted to validity intervals, and an as-of
join finds the latest interval of every matching rule at each capture's fetch time.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    coalesce,
    col,
    concat_ws,
    element_at,
    explode,
    least,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    replace,
    sequence,
    size,
    split,
    struct,
    substring_index,
    timestamp_micros,
    trim,
    try_url_decode,
    unix_micros,
)

from linkloom.functions.urls import normalize_url
from linkloom.llm import frames
from linkloom.llm.as_of import with_previous
from linkloom.llm.frames import Columns, named, self_contained
from linkloom.operators.skew import lookup
from linkloom.scratch import materialize, materialize_with_totals

# In ascending priority, used to break ties between a rule's entries with the same timestamp.
ACTIONS = ("remove", "allow", "block")

_RULE_KEY = ["pattern", "list_name"]
_ALWAYS, _NEVER = -(2**63), 2**63 - 1

# Captures the host and the path; scheme, user, port, query and fragment are ignored.
_HOST_AND_PATH = r"^\s*(?:(?:[a-z][a-z0-9+.-]*+:)?//)?(?:[^/?#]*@)?(\[[^\]]*\]|[^:/?#\s]*)[^/?#]*([^?#]*)"


def _parts(url: Column) -> Columns:
    """Split a URL or pattern into host ``labels`` and path ``segments``."""
    normalized = coalesce(normalize_url(url), lower(trim(url)))
    host, path = (regexp_extract(normalized, _HOST_AND_PATH, group) for group in (1, 2))
    decoded_path = lower(try_url_decode(replace(path, lit("+"), lit("%2B"))))
    return {
        "labels": regexp_extract_all(host, lit(r"[^.*]+"), 0),
        "segments": regexp_extract_all(coalesce(decoded_path, path), lit("[^/]+"), 0),
    }


def _build_pattern(labels: Column, segments: Column) -> Column:
    return concat_ws("/", array_join(labels, "."), segments)


def _to_epoch_micros(timestamp_col: str, default: int) -> Column:
    return coalesce(unix_micros(col(timestamp_col).cast("timestamp")), lit(default))


@self_contained
def validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert entries to validity intervals: ``pattern, list_name, action, valid_from, valid_to``.

    An entry is valid from its effective time (inclusive) until it expires or its rule's next entry
    takes effect (exclusive); a null bound is unbounded. Entries without a host or a known action
    are ignored, a null ``list_name`` becomes the empty string, and entries are deduplicated.
    """
    priority = array_position(lit(list(ACTIONS)), lower("action")).cast("int")
    deduplicated = (
        entries.select(
            _build_pattern(**_parts(col("pattern"))).alias("pattern"),
            coalesce("list_name", lit("")).alias("list_name"),
            _to_epoch_micros("effective_at", _ALWAYS).alias("start"),
            struct(
                priority.alias("rank"),
                _to_epoch_micros("expires_at", _NEVER).alias("end"),
            ).alias("entry"),
        )
        .filter("entry.rank > 0 AND pattern RLIKE '^[^/]'")
        .groupBy(*_RULE_KEY, "start")
        .agg(F.max("entry").alias("entry"))
    )
    start = col("start")
    end = least("entry.end", "previous")
    return (
        with_previous(deduplicated, _RULE_KEY, [start.desc()], "start")
        .withColumn("action", element_at(lit(list(ACTIONS)), col("entry.rank")))
        .filter((col("action") != "remove") & (start < end))
        .select(
            *_RULE_KEY,
            "action",
            timestamp_micros(nullif(start, lit(_ALWAYS))).alias("valid_from"),
            timestamp_micros(nullif(end, lit(_NEVER))).alias("valid_to"),
        )
    )


def _pattern_specificity(pattern_col: str) -> Columns:
    """Count a pattern's ``labels`` and ``segments``; higher counts are more specific."""
    return {
        "labels": size(split(substring_index(pattern_col, "/", 1), r"\.")),
        "segments": size(split(pattern_col, "/")) - 1,
    }


def _match_rules(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """Join each capture to every rule whose pattern matches its ``address``, regardless of time."""
    rules, max_depths = materialize_with_totals(
        intervals.select(*_RULE_KEY).distinct(),
        **{
            name: F.max(depth)
            for name, depth in _pattern_specificity("pattern").items()
        },
    )

    def explode_depths(name: str) -> Column:
        return explode(sequence(lit(0), least(size(name), lit(max_depths[name] or 0))))

    domain = F.slice(
        "labels", size("labels") - col("label_count") + 1, col("label_count")
    )
    candidates = (
        captures.withColumns(_parts(col("address")))
        .withColumn("label_count", explode_depths("labels"))
        .filter("label_count > 0")
        .withColumn("segment_count", explode_depths("segments"))
        .withColumn(
            "pattern",
            _build_pattern(domain, F.slice("segments", 1, col("segment_count"))),
        )
    )
    return materialize(
        lookup(candidates.select("address", "moment", "pattern"), rules, "pattern")
    )


@self_contained
def _deciding_entries(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the highest-precedence active entry per ``address, moment`` as ``decisive``.

    Captures that match no active entry are omitted.
    """
    intervals = validity_intervals(entries)
    interval_starts = intervals.select(
        *_RULE_KEY,
        _to_epoch_micros("valid_from", _ALWAYS).alias("moment"),
        struct(
            "action", "valid_from", _to_epoch_micros("valid_to", _NEVER).alias("end")
        ).alias("interval"),
    )
    matches = _match_rules(materialize(captures.distinct()), intervals)
    # Interval starts have a null address, so they sort before captures with the same timestamp.
    timeline = matches.unionByName(interval_starts, allowMissingColumns=True)
    precedence = struct(
        *named(_pattern_specificity("pattern")),
        "previous.action",
        *_RULE_KEY,
        "previous.valid_from",
    )
    return (
        with_previous(timeline, _RULE_KEY, ["moment", "address"], "interval")
        .filter("address IS NOT NULL AND moment < previous.end")
        .groupBy("address", "moment")
        .agg(F.max(precedence).alias("decisive"))
    )


def filter_urls(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Flag whether each capture (``url``, ``fetched_at``) was ``blocked`` at its fetch time.

    Among active entries, the longest domain takes precedence, then the longest path, then
    ``block`` over ``allow``. ``list_name``, ``pattern`` and ``listed_since`` describe the selected
    entry, or are null if none matches. Case, path percent-encoding and dot segments are normalized.

    Null URLs and URLs without a host are not blocked, and there is no URL length limit. A capture
    with a null timestamp is evaluated against open-ended entries only. Duplicate rows get the same
    result. Empty lists block nothing, and empty input produces empty output.
    """
    join_key = {
        "address": coalesce("url", lit("")),
        "moment": _to_epoch_micros("fetched_at", _NEVER - 1),
    }

    def build_outputs(result: Column) -> Columns:
        entry = result["decisive"]
        return {
            "blocked": entry["action"].eqNullSafe("block"),
            "list_name": entry["list_name"],
            "pattern": entry["pattern"],
            "listed_since": entry["valid_from"],
        }

    effective_entries = _deciding_entries(captures.select(*named(join_key)), entries)
    return frames.join_results(captures, effective_entries, join_key, build_outputs)
