"""Filter captures by the URL lists in effect at fetch time, using only DataFrame operations.

A list's history is a table of dated entries: ``list_name, pattern, action, listed_on, expires_on``.
``action`` is ``block``, ``allow`` or ``remove``. A pattern is a host, which also matches its
subdomains, optionally followed by whole path segments: ``example.com/forum``. Dates are in UTC.

Entries are converted to validity intervals. Each capture is exploded into its candidate patterns,
so the as-of join becomes an equi-join on pattern and year followed by a date filter.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_position,
    array_remove,
    coalesce,
    col,
    concat_ws,
    count,
    date_from_unix_date,
    explode,
    expr,
    greatest,
    isnull,
    lead,
    least,
    lit,
    lower,
    pmod,
    regexp_extract,
    replace,
    rtrim,
    sequence,
    size,
    split,
    struct,
    try_url_decode,
    unix_micros,
    when,
)

from sectorflow.llm.hot_keys import join_salted
from sectorflow.operators.join_sides import broadcast_if_small
from sectorflow.sources.scratch import materialize

# Matches scheme and user info, host (group 1), port, and path (group 2).
URL_PATTERN = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)[^/?#]*([^?#]*)"
# In descending precedence, for entries with the same pattern, list and date.
ACTIONS = ("block", "allow", "remove")
MICROS_PER_DAY = 86_400_000_000


def _host_labels(url_col: str) -> Column:
    return array_remove(
        split(lower(regexp_extract(url_col, URL_PATTERN, 1)), r"\."), ""
    )


def _path_segments(url_col: str) -> Column:
    """Return percent-decoded path segments, resolving empty ones, ``.`` and ``..``. Preserves case."""
    path = rtrim(regexp_extract(url_col, URL_PATTERN, 2))
    decoded = coalesce(try_url_decode(replace(path, lit("+"), lit("%2B"))), path)

    def resolve_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(size(acc) - 1, lit(0)))
        noop_case = when(segment.isin("", "."), acc)
        return noop_case.when(segment == "..", parent).otherwise(
            array_append(acc, segment)
        )

    return aggregate(
        split(decoded, "/"), array().cast("array<string>"), resolve_segment
    )


def _build_match_pattern(labels: Column | str, segments: Column | str) -> Column:
    return concat_ws("/", array_join(labels, "."), segments)


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Return ``list_name, pattern, action, valid_from, valid_until, n_labels, n_segments``.

    An entry is valid from ``listed_on`` (inclusive) until the earlier of its ``expires_on`` and the
    date of the next entry for the same pattern and list (exclusive); null means open-ended. Entries
    without a date, a host or a known action are ignored. Entries are deduplicated to one per list,
    pattern and date before sorting, which bounds each window partition by the number of days.
    ``block`` takes precedence over ``allow``, then ``remove``; ties go to the later expiry.
    """
    parsed = entries.select(
        col("list_name").cast("string"),
        _host_labels("pattern").alias("labels"),
        _path_segments("pattern").alias("segments"),
        "action",
        col("listed_on").cast("date").alias("valid_from"),
        col("expires_on").cast("date"),
    )
    valid_entries = parsed.where(
        col("action").isin(*ACTIONS) & col("valid_from").isNotNull()
    )
    precedence = -array_position(lit(list(ACTIONS)), col("action"))
    top_entry = F.max(struct(precedence, isnull("expires_on"), "expires_on", "action"))
    daily_entries = (
        valid_entries.where("size(labels) > 0")
        .groupBy(
            *(
                "list_name",
                _build_match_pattern("labels", "segments").alias("pattern"),
                "valid_from",
            ),
            size("labels").alias("n_labels"),
            size("segments").alias("n_segments"),
        )
        .agg(top_entry.alias("entry"))
    )
    history_window = Window.partitionBy("list_name", "pattern").orderBy("valid_from")
    valid_until = least(lead("valid_from").over(history_window), "entry.expires_on")
    intervals = daily_entries.select(
        *(
            "list_name",
            "pattern",
            "entry.action",
            "valid_from",
            valid_until.alias("valid_until"),
        ),
        *("n_labels", "n_segments"),
    )
    return intervals.where(
        "action != 'remove' AND coalesce(valid_until > valid_from, true)"
    )


def _fetch_date() -> Column:
    micros = unix_micros(col("fetched_at").cast("timestamp"))
    midnight = micros - pmod(micros, MICROS_PER_DAY)
    return date_from_unix_date((midnight / MICROS_PER_DAY).cast("int"))


def _lookup_key() -> Column:
    """Return the ``visit`` struct of URL and fetch date, the only capture fields used in matching."""
    url = col("url").cast("string").alias("url")
    return struct(url, _fetch_date().alias("day")).alias("visit")


def _resolve_matching_entries(visits: DataFrame, entries: DataFrame) -> DataFrame:
    """Return ``visit, n_active, action, list_name, pattern, valid_from`` for each matched visit."""
    intervals = materialize(build_validity_intervals(entries))
    distinct_visits = materialize(
        visits.select("visit").where("visit.day IS NOT NULL").distinct()
    )
    # Candidates deeper than the deepest pattern cannot match; skipping them keeps long URLs cheap.
    max_labels, max_segments = intervals.agg(
        F.max("n_labels"), F.max("n_segments")
    ).first()
    year = F.year("visit.day")
    first_year, last_year = (
        value or 0 for value in distinct_visits.agg(F.min(year), F.max(year)).first()
    )

    def explode_depths(array_col: str, min_depth: int, max_depth: int | None) -> Column:
        return explode(
            sequence(
                lit(min_depth), least(size(array_col), lit(max_depth or min_depth))
            )
        )

    parsed_visits = distinct_visits.withColumns(
        {"labels": _host_labels("visit.url"), "segments": _path_segments("visit.url")}
    )
    pattern = _build_match_pattern(
        expr("slice(labels, -i, i)"), expr("slice(segments, 1, j)")
    )
    candidates = materialize(
        parsed_visits.where("size(labels) > 0")
        .withColumn("i", explode_depths("labels", 1, max_labels))
        .withColumn("j", explode_depths("segments", 0, max_segments))
        .select(
            "visit", struct(pattern.alias("pattern"), year.alias("year")).alias("key")
        )
    )
    start_year = greatest(F.year("valid_from"), lit(first_year))
    end_year = least(F.year("valid_until"), lit(last_year))
    intervals_by_year = (
        intervals.where(start_year <= end_year)
        .withColumn("year", explode(sequence(start_year, end_year)))
        .withColumn("key", struct("pattern", "year"))
    )
    active_matches = join_salted(candidates, intervals_by_year, "key").where(
        "valid_from <= visit.day AND coalesce(visit.day < valid_until, true)"
    )
    precedence_key = (
        "struct(n_labels, n_segments, action, valid_from, list_name, pattern)"
    )
    best_matches = active_matches.groupBy("visit").agg(
        count("*").alias("n_active"), expr(f"max({precedence_key}) AS entry")
    )
    return best_matches.select("visit", "n_active", "entry.*").drop(
        "n_labels", "n_segments"
    )


def flag_blocked_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Return each ``page_id, url, fetched_at`` row with a ``blocked`` flag and its best match.

    The ``n_active`` entries that match on the fetch date are ranked by longest host, then longest
    path, then ``block`` over ``allow``, then most recent, then list name descending. A capture
    without a host or a fetch time matches nothing, so it is not blocked.
    """
    visits = materialize(captures.select("page_id", "fetched_at", _lookup_key()))
    joined = join_salted(
        visits, _resolve_matching_entries(visits, entries), "visit", "left"
    )
    return joined.selectExpr(
        *("page_id", "visit.url", "fetched_at"),
        "action <=> 'block' AS blocked",
        "coalesce(n_active, 0) AS n_active",
        *("list_name", "pattern", "valid_from"),
    )


def drop_blocked(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the rows of ``captures`` that were not blocked at fetch time, with all columns."""
    keyed_captures = captures.select(_lookup_key(), struct("*").alias("capture"))
    blocked = (
        _resolve_matching_entries(keyed_captures, entries)
        .where("action = 'block'")
        .select("visit.*")
    )
    blocked_lookup = broadcast_if_small(materialize(blocked))
    allowed = keyed_captures.select("visit.*", "capture").join(
        blocked_lookup, ["url", "day"], "left_anti"
    )
    return allowed.select("capture.*")
