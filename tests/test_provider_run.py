"""Lookups in rounds and snapshots from replies, against a made-up provider that fails at first."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from test_holdings import history, universe

from panelspark.plans import holdings as h
from panelspark.plans.provider_run import provider_snapshot_run
from panelspark.sources.lookup import lookup_in_rounds

REQUESTS = [(1,), (2,), (3,), (4,)]


def test_only_requests_without_a_usable_reply_are_sent_again(spark):
    # Request 1 is answered at once, 2 has an error beside its rows at first, 3 comes last, 4 never.
    script = spark.createDataFrame(
        [(1, 1, None, "a"), (1, 1, None, "a"), (2, 1, "timeout", "partial"), (2, 1, None, "partial"), (2, 2, None, "b"),
         (3, 3, None, "c"), (4, 3, "gone", None)], "id int, attempt int, error string, value string")
    sent, pauses = [], []

    def provider(due):
        sent.append(sorted(r.id for r in due.collect()))
        return due.join(script, ["id", "attempt"]).drop("attempt")

    replies, report = lookup_in_rounds(spark.createDataFrame(REQUESTS, "id int"), provider, ["id"], sleep=pauses.append)
    assert sent == [[1, 2, 3, 4], [2, 3, 4], [3, 4]]
    assert pauses == [1.0, 2.0]
    assert sorted(tuple(r) for r in replies.collect()) == [(1, "a"), (1, "a"), (2, "b"), (3, "c")]
    assert sorted(tuple(r) for r in report.collect()) == [
        (1, 1, "ok", None, 2), (2, 2, "ok", None, 1), (3, 3, "ok", None, 1), (4, 3, "exhausted", "gone", 0)]


def test_no_requests(spark):
    none = spark.createDataFrame([], "id int")
    provider = lambda due: due.select("id", F.lit(None).cast("string").alias("error"), F.lit("x").alias("value"))
    replies, report = lookup_in_rounds(none, provider, ["id"])
    assert replies.count() == report.count() == 0


def test_snapshots_from_replies_equal_those_of_the_whole_history(spark, scratch):
    held = history(spark)
    asked = []

    def provider(due):
        asked.extend((r.from_date, r.attempt) for r in due.collect())
        rows = held.join(due.withColumn("key", F.explode("isins")),
                         (F.col("instrument") == F.col("key")) & F.col("period_date").between(F.col("from_date"), F.col("asof_date")))
        # The first call for 2020 fails.
        error = F.when((F.year("asof_date") == 2020) & (F.col("attempt") == 1), "timeout")
        return rows.select("batch", "from_date", "asof_date", error.alias("error"), "instrument", "isin", "holdings_date",
                           "investor_type", "shares_held")

    run = provider_snapshot_run(universe(spark), provider, scratch, 2015, 2020, sleep=lambda s: None)
    want = h.holdings_snapshots(held, universe(spark), 2015, 2020)
    assert run.snapshots.exceptAll(want).count() == want.exceptAll(run.snapshots).count() == 0
    # Whole years are requested only where no year-end reply has rows: 2015 never has any, 2019 has quarters.
    assert {day for day, _ in asked if day.month == 1} == {dt.date(2015, 1, 1), dt.date(2019, 1, 1)}
    years = {r.asof_date.year: (r.ok, r.used_fallback, r.error) for r in run.years.collect()}
    assert years == {2015: (False, True, "no_rows"), 2016: (False, False, "all_types_blank"), 2017: (False, False, "all_shares_null"),
                     2018: (True, False, None), 2019: (True, True, None), 2020: (True, False, None)}
    assert {r.attempts for r in run.requests.where("year(asof_date) = 2020").collect()} == {2}
    assert {r.file_name for r in run.files.collect()} == {
        f"SharesHeld{year}{kind}.dta" for year in (2018, 2019, 2020) for kind in ("", "_bytype")}
