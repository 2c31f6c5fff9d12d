"""Saved explorer searches applied to the flow log.

A saved search holds an optional time window (whole minutes, both ends included),
optional value lists for protocol, action, ports and addresses, and an optional
row cap. All searches are evaluated in one pass over the flows.

Each search is filed under its narrowest criterion: the values of an address or port
list, else its window, else a protocol or action list. A window is filed under one or two time
buckets about as wide as itself. A flow looks itself up under its own values and
buckets, an equality join, and only the searches found are compared criterion by
criterion. Searches that bound time on one side at most and list nothing meet every flow.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsight.functions.timestamps import minutes_since_1970
from flowsight.operators.ordering import count_pages, number_rows, page_rows, then_by_content
from flowsight.schema import EXPLORER_COLUMNS
from flowsight.session import spread
from flowsight.sources.store import read_log_table

# Searches and list values that are broadcast together; more are joined by a shuffle.
VALUES_PER_BROADCAST = 1_000_000

_LISTS = (
    ("protocols", "protocol"),
    ("actions", "action"),
    ("src_ports", "src_port"),
    ("dst_ports", "dst_port"),
    ("src_ips", "src_ip"),
    ("dst_ips", "dst_ip"),
)

def match_order() -> list[Column]:
    """Order of a search's matches: time, then ``log_id``, then the other columns."""
    return then_by_content([F.col("ts").asc(), F.col("log_id").asc()], EXPLORER_COLUMNS[1:])


def _list_allows(list_col: str, value_col: str) -> Column:
    """A null or empty list restricts nothing; otherwise the value must be in it."""
    lst = F.col(list_col)
    return lst.isNull() | (F.size(lst) == 0) | F.coalesce(F.array_contains(lst, F.col(value_col)), F.lit(False))


def time_allows() -> Column:
    """Non-null time within the search's window; the end minute is included whole."""
    ts = F.col("ts")
    start = F.col("start_minute")
    end = F.col("end_minute")
    return (
        ts.isNotNull()
        & (start.isNull() | (ts >= start))
        & (end.isNull() | (ts < end + F.expr("INTERVAL 1 MINUTE")))
    )


def match_condition() -> Column:
    """Every criterion of a search, ANDed; ports and addresses must be present."""
    cond = time_allows()
    for column in ("src_port", "dst_port", "src_ip", "dst_ip"):
        cond = cond & F.col(column).isNotNull()
    for list_col, value_col in _LISTS:
        cond = cond & _list_allows(list_col, value_col)
    return cond


# Criteria a search may be filed under, narrowest first. Windows have one path for each bucket width.
_PATHS = {"src_ip": 1, "dst_ip": 2, "src_port": 3, "dst_port": 4, "protocol": 5, "action": 6}
_ANY, _WINDOW = 0, 100


def _filed(searches: DataFrame, by_lists: bool) -> DataFrame:
    """(search_id, path, value): where each search is found, every place once."""

    def entry(path: int, value: Column) -> Column:
        return F.struct(F.lit(path).cast("int").alias("path"), value.cast("bigint").alias("value"))

    def entries(name: str, path: int) -> Column:
        return F.transform(F.array_distinct(name), lambda value: entry(path, F.xxhash64(value)))

    first, last = minutes_since_1970(F.col("start_minute")), minutes_since_1970(F.col("end_minute"))
    width = F.length(F.bin(last - first))  # buckets of 2 ** width minutes are as long as the window at least
    buckets = F.expr("sequence(shiftright(first, width), shiftright(last, width))")
    window = F.when(F.col("first") <= F.col("last"), F.transform(buckets, lambda b: F.struct((F.col("width") + _WINDOW).cast("int").alias("path"), b.alias("value"))))
    bounded = F.col("first").isNotNull() & F.col("last").isNotNull()
    listed = {value: (F.coalesce(F.size(name), F.lit(0)) > 0, entries(name, _PATHS[value])) for name, value in _LISTS}
    places = F.when(F.lit(False), F.array(entry(_ANY, F.lit(0))))
    for value in ("src_ip", "dst_ip", "src_port", "dst_port") if by_lists else ():
        places = places.when(*listed[value])
    places = places.when(bounded, window)
    for value in ("protocol", "action") if by_lists else ():
        places = places.when(*listed[value])
    places = places.otherwise(F.array(entry(_ANY, F.lit(0))))
    timed = searches.withColumns({"first": first, "last": last}).withColumn("width", F.when(F.col("first") <= F.col("last"), width))
    return timed.select("search_id", F.explode(places).alias("place")).select("search_id", "place.path", "place.value")


def _pair(flows: DataFrame, searches: DataFrame, condition: Column, by_lists: bool = True) -> DataFrame:
    """Flows paired with the searches whose ``condition`` they satisfy.

    ``by_lists`` tells that ``condition`` includes the value lists, so that searches may be filed
    under them. The searches and their values are counted first, and broadcast up to ``VALUES_PER_BROADCAST``.
    Only ``ts`` decides; ``stored_matches`` also bounds the days of a partitioned store.
    """
    filed = _filed(searches, by_lists)
    values = sum((F.greatest(F.coalesce(F.size(name), F.lit(0)), F.lit(0)) for name, _ in _LISTS), F.lit(1))
    small = (searches.agg(F.sum(values).alias("n")).first().n or 0) <= VALUES_PER_BROADCAST
    sized = F.broadcast if small else lambda df: df
    lo, hi = search_window(searches)
    if lo is not None:
        flows = flows.where(F.col("ts") >= F.lit(lo.isoformat(sep=" ")).cast("timestamp_ntz"))
    if hi is not None:
        flows = flows.where(F.col("ts") < F.lit(hi.isoformat(sep=" ")).cast("timestamp_ntz"))
    flows = spread(flows.where("ts is not null"), "log_id")
    names = {path: name for name, path in _PATHS.items()}
    places = []
    for (path,) in filed.select("path").distinct().collect():
        if path > _WINDOW:
            value = F.shiftright(minutes_since_1970(F.col("ts")), path - _WINDOW)
        else:
            value = F.xxhash64(names[path]) if path else F.lit(0)
        places.append(F.struct(F.lit(path).alias("path"), value.cast("bigint").alias("value")))
    places = F.array(*places) if places else F.lit(None).cast("array<struct<path int, value bigint>>")
    candidates = flows.select("*", F.explode(places).alias("_place"))
    found = candidates.join(
        sized(filed.withColumnRenamed("search_id", "_found")),
        (F.col("_place.path") == F.col("path")) & (F.col("_place.value") == F.col("value")),
    ).drop("_place", "path", "value")
    return found.join(sized(searches), (F.col("_found") == F.col("search_id")) & condition).drop("_found")


def search_window(searches: DataFrame) -> tuple[dt.datetime | None, dt.datetime | None]:
    """First moment that any search allows and the first one after all of them, null where a search has no bound."""
    row = searches.agg(
        F.min("start_minute").alias("lo"),
        F.max("end_minute").alias("hi"),
        F.count_if(F.col("start_minute").isNull()).alias("open_lo"),
        F.count_if(F.col("end_minute").isNull()).alias("open_hi"),
    ).first()
    hi = None if row.open_hi or row.hi is None else row.hi + dt.timedelta(minutes=1)
    return None if row.open_lo else row.lo, hi


def search_matches(flows: DataFrame, searches: DataFrame) -> DataFrame:
    """(search, flow) pairs where the flow matches the search; repeats included."""
    return _pair(flows, searches, match_condition())


def stored_matches(spark: SparkSession, store: str, searches: DataFrame) -> DataFrame:
    """``search_matches`` over a day-partitioned flow store, reading only the days that some search allows."""
    lo, hi = search_window(searches)
    last_day = hi and (hi - dt.timedelta(microseconds=1)).date()
    return search_matches(read_log_table(spark, store, lo and lo.date(), last_day), searches)


def explore_search(flows: DataFrame, searches: DataFrame) -> DataFrame:
    """Each search's matches in time order (then ``log_id``), cut at its row cap.

    Positions are numbered from 1 per search with the distributed numbering, so a
    search matching most of the log is not sorted by one task.
    """
    matches = search_matches(flows, searches).select(
        "search_id", "row_cap", "log_id", *EXPLORER_COLUMNS
    )
    numbered = number_rows(matches, match_order(), partition_by=["search_id"])
    kept = numbered.where(F.col("row_cap").isNull() | (F.col("position") <= F.col("row_cap")))
    return kept.select("search_id", "position", "log_id", *EXPLORER_COLUMNS)


def search_match_counts(flows: DataFrame, searches: DataFrame, page_size: int = 50) -> DataFrame:
    """Matches per search (row caps ignored) and the pages of ``page_size`` they fill, at least one."""
    counts = count_pages(search_matches(flows, searches), page_size, partition_by=["search_id"])
    every = searches.select("search_id").join(counts, "search_id", "left")
    return every.select(
        "search_id",
        F.coalesce("matches", F.lit(0)).cast("bigint").alias("matches"),
        F.coalesce("pages", F.lit(1)).cast("bigint").alias("pages"),
    )


def page_search_results(flows: DataFrame, searches: DataFrame, page: int = 2, size: int = 20) -> DataFrame:
    """One page of each search's matches in time order (row caps ignored)."""
    matches = search_matches(flows, searches).select("search_id", "log_id", *EXPLORER_COLUMNS)
    paged = page_rows(matches, match_order(), page, size, partition_by=["search_id"])
    return paged.select("search_id", "position", "log_id", *EXPLORER_COLUMNS)


def cascading_facets(flows: DataFrame, searches: DataFrame) -> DataFrame:
    """Each field's remaining values after only the earlier filters of each search.

    Filters apply in the order time, protocols, actions, source ports, destination
    ports, source addresses, destination addresses; port and address filters also
    drop rows whose field is null. One pass: each (search, flow) pair passing the
    time window emits the facets it reaches, then values are de-duplicated (first
    within each task, then across tasks).
    """
    pairs = _pair(flows, searches, time_allows(), by_lists=False)
    reach = F.lit(True)
    facets = []
    for list_col, value_col in _LISTS:
        facets.append(
            F.when(reach & F.col(value_col).isNotNull(), F.struct(
                F.lit(value_col).alias("facet"), F.col(value_col).cast("string").alias("value")
            ))
        )
        allows = _list_allows(list_col, value_col)
        if value_col in ("src_port", "dst_port", "src_ip", "dst_ip"):
            allows = allows & F.col(value_col).isNotNull()
        reach = reach & allows
    exploded = pairs.select("search_id", F.explode(F.array(*facets)).alias("f")).where(F.col("f").isNotNull())
    return exploded.select("search_id", "f.facet", "f.value").distinct()


def explorer_summary(matches_numbered: DataFrame, searches: DataFrame) -> DataFrame:
    """Per search: all matches, the matches kept by the row cap, and their first and last time."""
    stats = matches_numbered.groupBy("search_id").agg(
        F.count(F.lit(1)).alias("matched"),
        F.count_if(F.col("row_cap").isNull() | (F.col("position") <= F.col("row_cap"))).alias("returned"),
        F.min(F.when(F.col("row_cap").isNull() | (F.col("position") <= F.col("row_cap")), F.col("ts"))).alias(
            "first_ts"
        ),
        F.max(F.when(F.col("row_cap").isNull() | (F.col("position") <= F.col("row_cap")), F.col("ts"))).alias(
            "last_ts"
        ),
    )
    every = searches.select("search_id").join(stats, "search_id", "left")
    return every.select(
        "search_id",
        F.coalesce("matched", F.lit(0)).cast("bigint").alias("matched"),
        F.coalesce("returned", F.lit(0)).cast("bigint").alias("returned"),
        "first_ts",
        "last_ts",
    )
