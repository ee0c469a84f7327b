"""Point-in-time filtering of page captures against URL blocklists and allowlists.

A list is a change log of dated entries, which are converted to validity intervals. Each capture is
expanded into its domain suffixes and path prefixes, and an as-of join finds the interval active at
fetch time for each. The join unions and sorts captures and intervals in evenly sized range buckets
instead of pairing them, so neither a host with most of the captures nor a pattern with a long
history becomes a hot key. Only the DataFrame API is used.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_remove,
    coalesce,
    col,
    concat_ws,
    flatten,
    last,
    least,
    lit,
    lower,
    max_by,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    sequence,
    size,
    split,
    struct,
    transform,
    unix_micros,
    when,
)

from martwright.llm.expressions import let
from martwright.operators.joins import join_dimension
from martwright.operators.ordered import SLICE_COL, with_range_bucket, with_previous_row
from martwright.sources.scratch import materialize

# In ascending order of precedence, to break ties between entries with the same pattern and date.
ACTIONS = ("remove", "allow", "block")
# Matches an optional scheme and user, the host (group 1), an optional port, and the path (group 2).
URL_PATTERN = (
    r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/\\?#]*@)?"
    r"(\[[^\]]*\]|[^/\\?#:\s]*)[^/\\?#]*([^?#\s]*)"
)
MAX_TIMESTAMP_MICROS = 2**63 - 1


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert entries (``pattern``, ``action``, ``effective_at``, ``expires_at``) to intervals.

    A pattern is a domain with an optional path. A ``block`` or ``allow`` entry is valid until it
    expires or the pattern's next entry takes effect; ``remove`` only closes the previous interval.

    Returns the normalised ``pattern``, ``action``, ``valid_from`` (inclusive) and ``valid_to``
    (exclusive); a null bound is open-ended. Entries without a host or a known action are dropped.
    Ties on the effective date are broken by action (block, then allow, then remove) and then by
    latest expiry. Entries are deduplicated, and other columns are ignored.
    """
    entry = struct("action", "effective_at", "expires_at")
    precedence = struct(
        array_position(lit(list(ACTIONS)), col("action")),
        _to_epoch_micros("expires_at", MAX_TIMESTAMP_MICROS),
    )
    changes = materialize(
        entries.filter(
            col("action").isin(*ACTIONS) & (size(_host_labels("pattern")) > 0)
        )
        .groupBy(
            _build_pattern(_host_labels("pattern"), _path_segments("pattern")).alias(
                "pattern"
            ),
            (-_to_epoch_micros("effective_at", -MAX_TIMESTAMP_MICROS)).alias("age"),
        )
        .agg(max_by(entry, precedence).alias("entry"))
        .select("pattern", "age", "entry.*")
    )
    bucketed_changes = with_range_bucket(changes, ["pattern"], ["age"])
    with_next_change = with_previous_row(
        bucketed_changes, ["pattern"], ["age"], ["effective_at"]
    )
    intervals = with_next_change.filter(col("action") != "remove").select(
        "pattern",
        "action",
        col("effective_at").alias("valid_from"),
        least("expires_at", "previous.effective_at").alias("valid_to"),
    )
    return intervals.filter(
        _to_epoch_micros("valid_from", -MAX_TIMESTAMP_MICROS)
        < _to_epoch_micros("valid_to", MAX_TIMESTAMP_MICROS)
    )


def apply_url_rules(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Annotate captures (``url``, ``fetched_at``) with the rule active at their fetch time.

    Rules come from ``build_validity_intervals``. A pattern matches its domain and subdomains, and
    its path and subpaths. Scheme, user, port, query, fragment and host case are ignored. Among the
    active matches, the longest domain takes precedence, followed by the longest path.

    Returns every input row, including duplicates, with these columns added or replaced: the
    selected ``pattern`` with its ``action``, ``valid_from`` and ``valid_to`` (all null if no rule
    applies), and ``kept``, which is false only for ``block``. A null URL or one without a host
    matches nothing. A null fetch time is treated as later than every date in the list. Either
    input may be empty.
    """
    intervals = materialize(build_validity_intervals(entries))
    captures_with_id = materialize(
        captures.select(
            monotonically_increasing_id().alias("capture"), struct("*").alias("row")
        )
    )
    active_matches = _as_of_join(
        _match_listed_patterns(captures_with_id, intervals), intervals
    ).filter(
        col("rule").isNotNull()
        & (col("at") < _to_epoch_micros("rule.valid_to", MAX_TIMESTAMP_MICROS))
    )
    best_matches = active_matches.groupBy("capture").agg(
        max_by("rule", "specificity").alias("rule")
    )

    rule_cols = {name: col("rule")[name] for name in intervals.columns}
    rule_cols["kept"] = ~col("rule.action").eqNullSafe("block")
    passthrough_cols = {
        name: col("row")[name]
        for name in captures.columns
        if name.lower() not in rule_cols
    }
    return captures_with_id.join(best_matches, "capture", "left").select(
        *(value.alias(name) for name, value in (passthrough_cols | rule_cols).items())
    )


def _match_listed_patterns(
    captures_with_id: DataFrame, intervals: DataFrame
) -> DataFrame:
    """Return one row per ``capture`` and matching listed ``pattern``, active or not."""
    # Cap candidate expansion at the maximum depth of the listed patterns, however deep the URL is.
    max_depths = intervals.agg(
        F.max(size(_host_labels("pattern"))), F.max(size(_path_segments("pattern")))
    )
    max_labels, max_segments = (depth or 0 for depth in max_depths.first())

    def build_candidate_patterns(url_parts: Column) -> Column:
        def build_domain_patterns(num_labels: Column) -> Column:
            domain = F.slice(url_parts.labels, -num_labels, num_labels)
            depths = sequence(
                lit(0), least(size(url_parts.segments), lit(max_segments))
            )
            return transform(
                depths,
                lambda n: _build_pattern(domain, F.slice(url_parts.segments, 1, n)),
            )

        label_limit = least(size(url_parts.labels), lit(max_labels))
        return when(
            label_limit > 0,
            flatten(transform(sequence(lit(1), label_limit), build_domain_patterns)),
        )

    url_parts = struct(
        _host_labels("row.url").alias("labels"),
        _path_segments("row.url").alias("segments"),
    )
    candidates = captures_with_id.select(
        "capture",
        _to_epoch_micros("row.fetched_at", MAX_TIMESTAMP_MICROS - 1).alias("at"),
        posexplode(let(url_parts, build_candidate_patterns)).alias(
            "specificity", "pattern"
        ),
    )
    listed_patterns = materialize(intervals.select("pattern").distinct())
    return join_dimension(
        candidates, listed_patterns, "pattern", "left_semi", spread_by="capture"
    )


def _as_of_join(probes: DataFrame, intervals: DataFrame) -> DataFrame:
    """Join each probe to the latest ``rule`` for its ``pattern`` starting at or before ``at``."""
    interval_starts = intervals.select(
        "pattern",
        _to_epoch_micros("valid_from", -MAX_TIMESTAMP_MICROS).alias("at"),
        struct("*").alias("rule"),
    )
    # Interval starts have a null capture, so they sort before captures with the same timestamp.
    order_by = ["at", "capture"]
    events = with_range_bucket(
        interval_starts.unionByName(probes, allowMissingColumns=True),
        ["pattern"],
        order_by,
    )

    prior_buckets_window = (
        Window.partitionBy("pattern")
        .orderBy(SLICE_COL)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover_rules = (
        events.groupBy("pattern", SLICE_COL)
        .agg(max_by("rule", when(col("rule").isNotNull(), col("at"))).alias("last"))
        .select(
            "pattern",
            SLICE_COL,
            last("last", ignorenulls=True).over(prior_buckets_window).alias("carried"),
        )
        .filter(col("carried").isNotNull())
    )
    bucket_window = Window.partitionBy("pattern", SLICE_COL).orderBy(*order_by)
    bucket_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        events.withColumn("rule", last("rule", ignorenulls=True).over(bucket_window))
        .filter(col("capture").isNotNull())
        .join(carryover_rules, ["pattern", SLICE_COL], "left")
        .withColumn("rule", coalesce("rule", "carried"))
    )


def _host_labels(url_col: str) -> Column:
    host = lower(regexp_extract(coalesce(url_col, lit("")), URL_PATTERN, 1))
    return array_remove(split(host, r"\."), "")


def _path_segments(url_col: str) -> Column:
    path = regexp_extract(coalesce(url_col, lit("")), URL_PATTERN, 2)
    return array_remove(split(path, r"[/\\]"), "")


def _build_pattern(labels: Column, segments: Column) -> Column:
    return concat_ws("/", concat_ws(".", labels), segments)


def _to_epoch_micros(timestamp_col: str, default: int) -> Column:
    return coalesce(unix_micros(col(timestamp_col).cast("timestamp")), lit(default))
