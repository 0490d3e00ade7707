"""Joins on time: the latest event up to a moment, and events within intervals.

Neither puts a key's rows into one task, nor pairs all of them up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelspark.session import materialize


def latest_before(moments: DataFrame, events: DataFrame, keys: list[str], time: str, name: str = "latest") -> DataFrame:
    """For each distinct (keys, time) of ``moments``, the latest time of an event of these keys up to it.

    Returns keys, ``time`` and ``name``, which is null where there is no earlier event. Null keys match
    nothing, and null times are left out. Moments and events are sorted together into ranges; each range
    is searched on its own, and the last event of a key is carried into the ranges that go on with it.
    """
    columns = [*keys, time]
    both = (events.select(*columns, F.lit(0).alias("_asks")).union(moments.select(*columns, F.lit(1)))
            .dropna(subset=columns).distinct())
    ordered = materialize(both.orderBy(*columns, "_asks").withColumn("_part", F.shiftright(F.monotonically_increasing_id(), 33)))
    event = F.when(F.col("_asks") == 0, F.col(time))
    within = Window.partitionBy("_part", *keys).orderBy(time, "_asks").rowsBetween(Window.unboundedPreceding, 0)
    found = ordered.withColumn("_own", F.max(event).over(within)).where("_asks = 1")
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = (ordered.groupBy("_part", *keys).agg(F.max(event).alias("_last"))
               .withColumn("_carried", F.max("_last").over(before)).where("_carried IS NOT NULL").drop("_last"))
    # Only the first key of a range can go on from the range before: at most one row for each range.
    return (found.join(F.broadcast(carried), ["_part", *keys], "left")
            .select(*columns, F.coalesce("_own", "_carried").alias(name)))


def events_within(events: DataFrame, intervals: DataFrame, keys: list[str], day: str, begin: str, end: str) -> DataFrame:
    """Each event joined to the intervals of its keys that hold its day; ``begin`` and ``end`` belong to them.

    ``day``, ``begin`` and ``end`` are date columns. Time is cut into bins at least as long as an interval,
    a power of two days, so that each interval lies in one or two of them, however long it is and however
    it overlaps others. Intervals that end before they begin, and rows with nulls, match nothing.
    """
    first, last = F.unix_date(begin), F.unix_date(end)
    size = F.ceil(F.log2(last - first + 1)).cast("int")
    sized = materialize(intervals.where(F.col(begin) <= F.col(end)).withColumn("_size", size))
    sizes = [r[0] for r in sized.select("_size").distinct().collect()]  # powers of two: about 20 at most
    bins = F.array_distinct(F.array(*[F.expr(f"shiftright(unix_date(`{c}`), _size)") for c in (begin, end)]))
    sized = sized.withColumn("_bin", F.explode(bins))
    dealt = (events.withColumn("_size", F.explode(F.array(*map(F.lit, sizes)).cast("array<int>")))
             .withColumn("_bin", F.expr(f"shiftright(unix_date(`{day}`), _size)")))
    return (dealt.join(sized, [*keys, "_size", "_bin"]).where(F.col(day).between(F.col(begin), F.col(end)))
            .drop("_size", "_bin"))
