"""Streaming jobs against their batch definitions, over several files and a restart."""

from __future__ import annotations

import os

import pandas as pd
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from panelspark.plans import holdings as h
from panelspark.streaming import ingest, monitors, refresh
from panelspark.streaming.sources import history_stream, run_to_end


def split_history(spark, data_root, folder, parts=4):
    """The sf0.001 history written as several files, so the stream sees several batches."""
    hist = spark.read.parquet(os.path.join(data_root, "sf0.001", "holdings_history.parquet"))
    pdf = hist.toPandas().sort_values("fetched_at", kind="stable")
    n = len(pdf)
    for i in range(parts):
        chunk = pdf.iloc[i * n // parts:(i + 1) * n // parts]
        chunk.to_parquet(os.path.join(folder, f"holdings_history_{i:02d}.parquet"), index=False,
                         coerce_timestamps="us")
    return hist


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((x is None, str(x)) for x in t))


def test_ingest_survives_restart(spark, data_root, scratch):
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    hist = split_history(spark, data_root, src)
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    first = ingest.start_ingest(history_stream(spark, src, max_files_per_trigger=1), out, ck)
    run_to_end(first)
    # A second start from the same checkpoint must add nothing.
    run_to_end(ingest.start_ingest(history_stream(spark, src, max_files_per_trigger=1), out, ck))
    got = ingest.read_ingested(spark, out)
    assert rows_of(got) == rows_of(h.normalize_holdings(hist))


def test_hourly_counts_and_sessions_match_batch(spark, data_root, scratch):
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    hist = split_history(spark, data_root, src, parts=3)
    st, ck = os.path.join(scratch, "state"), os.path.join(scratch, "ck")
    run_to_end(monitors.start_hourly_arrivals(history_stream(spark, src, max_files_per_trigger=1),
                                              st, ck))
    got = {r.window_start: (r.rows, r.instruments, r.periods)
           for r in monitors.hourly_arrival_counts(spark, st).collect()}
    pdf = hist.select("fetched_at", "instrument", "period_date").toPandas()
    pdf["h"] = pdf["fetched_at"].dt.floor("h")
    g = pdf.groupby("h").agg(rows=("instrument", "size"), instruments=("instrument", "nunique"),
                             periods=("period_date", "nunique"))
    expected = {k.to_pydatetime(): (int(r.rows), int(r.instruments), int(r.periods))
                for k, r in g.iterrows()}
    assert got == expected

    st2, ck2 = os.path.join(scratch, "state2"), os.path.join(scratch, "ck2")
    run_to_end(monitors.start_fetch_sessions(history_stream(spark, src, max_files_per_trigger=1),
                                             st2, ck2))
    sessions = {(r.instrument, r.session_start): (r.session_end, r.rows, r.periods)
                for r in monitors.fetch_sessions(spark, st2).collect()}
    brute = {}
    for inst, grp in pdf.sort_values("fetched_at").groupby("instrument"):
        start, last, members = None, None, []
        for ts, per in zip(grp["fetched_at"], grp["period_date"]):
            if last is not None and ts - last >= pd.Timedelta(minutes=30):
                brute[(inst, start.to_pydatetime())] = (last.to_pydatetime(), len(members),
                                                        len(set(members)))
                start, members = None, []
            start = ts if start is None else start
            last = ts
            members.append(per)
        brute[(inst, start.to_pydatetime())] = (last.to_pydatetime(), len(members),
                                                len(set(members)))
    assert sessions == brute


def test_incremental_refresh_matches_batch(spark, data_root, scratch):
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    hist = split_history(spark, data_root, src, parts=3)
    uni = h.universe_of(spark, os.path.join(data_root, "sf0.001"))
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    run_to_end(refresh.start_snapshot_refresh(
        history_stream(spark, src, max_files_per_trigger=1), uni, out, ck))
    got = refresh.read_refreshed(spark, out)
    expected = h.holdings_snapshots(hist, uni)
    assert rows_of(got) == rows_of(expected)
    status = refresh.read_refreshed(spark, out, "status").select(
        "asof_date", "ok", "used_fallback", "input_rows", "output_rows", "error")
    batch_status = h.snapshot_year_status(hist, uni).where(F.col("input_rows") > 0)
    assert rows_of(status.where(F.col("input_rows") > 0)) == rows_of(batch_status)


def test_refresh_stores_only_year_end_rows_by_year(spark, scratch):
    import datetime as dt
    src, out = os.path.join(scratch, "src"), os.path.join(scratch, "out")
    os.makedirs(src)
    uni = spark.createDataFrame([("US0000000011",), ("US0000000022",)], "isin string")
    fetched = dt.datetime(2021, 5, 1)

    def row(instrument, day, shares, isin=None):
        text = day.isoformat()
        return (instrument, day, isin, text, text, None, None, "Fund", shares, fetched)

    # Made-up deliveries: 2020 first has quarters only, then a year-end row of another list, then one of this list.
    # 2019 has its year end from the start, and 1999 is before the first snapshot. One row comes twice.
    quarter, end = dt.date(2020, 9, 30), dt.date(2020, 12, 31)
    files = [[row("US0000000011", dt.date(2020, 3, 31), "5"), row("US0000000011", quarter, "7"), row("US0000000011", quarter, "7"),
              row("US0000000022", dt.date(2019, 12, 31), "3"), row("US0000000011", dt.date(2019, 6, 30), "4"),
              row("US0000000011", dt.date(1999, 12, 31), "1"), row("US0000000011", dt.date(1999, 3, 31), "1")],
             [row("FI0000000033", end, "9"), row("us0000000022 ", quarter, "n.a.", "")],
             [row("US0000000022", end, "8", "US0000000022")]]
    schema = ("instrument string, period_date date, isin string, holdings_date string, earliest_holdings_date string, "
              "prev_holdings_date string, cons_filing_date string, investor_type string, shares_held string, fetched_at timestamp")
    for i, fallback in enumerate([True, True, False]):
        pq.write_table(spark.createDataFrame(files[i], schema).toArrow(), os.path.join(src, f"holdings_history_{i}.parquet"))
        got = refresh.refresh_to_end(history_stream(spark, src), uni, out, os.path.join(scratch, "ck"))
        arrived = spark.createDataFrame([r for rows in files[:i + 1] for r in rows], schema)
        assert rows_of(got) == rows_of(h.holdings_snapshots(arrived, uni))
        assert {r.used_fallback for r in got.where("year(asof_date) = 2020").collect()} == {fallback}
        status = refresh.read_refreshed(spark, out, "status").where("input_rows > 0")
        assert rows_of(status.select("asof_date", "input_rows", "output_rows")) == rows_of(
            h.snapshot_year_status(arrived, uni).where("input_rows > 0").select("asof_date", "input_rows", "output_rows"))
    stored = spark.read.parquet(f"{out}/raw_history")
    assert stored.count() == 10
    by_year = stored.where(F.col("period_year") != refresh.OTHER_ROWS)
    assert {(r.period_year, r.period_date) for r in by_year.collect()} == {
        (y, dt.date(y, 12, 31)) for y in (1999, 2019, 2020)}


def test_session_across_midnight_and_batches(spark, scratch):
    import datetime as dt
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    base = dt.datetime(2020, 1, 1, 23, 40)
    # Made-up deliveries: 23:40 and 00:05 (next day) in different files, then 01:00 alone.
    times = [[base], [base + dt.timedelta(minutes=25)], [base + dt.timedelta(minutes=80)]]
    for i, ts in enumerate(times):
        pd.DataFrame({"instrument": ["X"] * len(ts), "period_date": [dt.date(2019, 12, 31)] * len(ts),
                      "fetched_at": ts}).to_parquet(
            os.path.join(src, f"holdings_history_{i}.parquet"), index=False, coerce_timestamps="us")
    st, ck = os.path.join(scratch, "state"), os.path.join(scratch, "ck")
    run_to_end(monitors.start_fetch_sessions(history_stream(spark, src, max_files_per_trigger=1),
                                             st, ck))
    got = sorted((r.session_start, r.session_end, r.rows)
                 for r in monitors.fetch_sessions(spark, st).collect())
    assert got == [(base, base + dt.timedelta(minutes=25), 2),
                   (base + dt.timedelta(minutes=80), base + dt.timedelta(minutes=80), 1)]


def test_watermark_drops_late_quarters(spark, scratch):
    import datetime as dt
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    d = dt.date
    # Made-up deliveries: the last file brings a row for a quarter already behind the watermark
    # (late rows are judged against the watermark of the previous batch) and one still open.
    files = [[("X", d(2020, 3, 31), "10"), ("X", d(2020, 3, 31), "5")],
             [("X", d(2021, 6, 30), "7")],
             [("X", d(2022, 12, 31), "2")],
             [("X", d(2020, 3, 31), "100"), ("X", d(2021, 6, 30), "1")]]
    for i, rows in enumerate(files):
        path = os.path.join(src, f"holdings_history_{i}.parquet")
        pd.DataFrame(rows, columns=["instrument", "period_date", "shares_held"]).to_parquet(
            path, index=False)
        # The file source takes files in modification order; space them a minute apart.
        os.utime(path, (1_600_000_000 + 60 * i, 1_600_000_000 + 60 * i))
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    run_to_end(monitors.start_watermarked_period_totals(
        history_stream(spark, src, max_files_per_trigger=1), out, ck, delay="90 days"))
    got = sorted((r.period_date, r.rows, r.shares_total) for r in spark.read.parquet(out).collect())
    # 2020-03-31 was final before its late row arrived; 2021-06-30 still took its second row.
    assert got[:2] == [(d(2020, 3, 31), 2, 15.0), (d(2021, 6, 30), 2, 8.0)]


def test_hourly_counts_equal_over_a_file_and_a_folder(spark, data_root, scratch):
    from panelspark.streaming.jobs import run_hourly_arrival_counts
    source = f"{data_root}/sf0.001"
    spark.read.parquet(f"{source}/holdings_history.parquet").repartition(5).write.parquet(
        f"{scratch}/holdings_history.parquet")
    one, many = (sorted(map(str, run_hourly_arrival_counts(spark, folder).collect())) for folder in (source, scratch))
    assert one == many and len(one) > 0


def test_ingest_parses_a_batch_once_and_quarantines(spark, data_root, scratch):
    src, out = os.path.join(scratch, "src"), os.path.join(scratch, "out")
    os.makedirs(src)
    hist = split_history(spark, data_root, src, parts=2)
    ingest.ingest_to_end(history_stream(spark, src, max_files_per_trigger=1), out, os.path.join(scratch, "ck"))
    got = spark.read.parquet(f"{out}/quarantine").drop("ingest_batch")
    assert got.count() > 0 and rows_of(got) == rows_of(h.quarantine_rows(hist))
    # The reasons were found in the pass that wrote the canonical rows.
    kept = spark.read.parquet(f"{out}/canonical")
    assert kept.where("_quarantine IS NOT NULL").count() == got.count()


def test_sessions_are_dealt_over_tasks_by_their_number_of_rows(spark, scratch, monkeypatch):
    import datetime as dt
    monkeypatch.setattr(monitors, "SESSION_ROWS_PER_TASK", 10)
    src, st = os.path.join(scratch, "src"), os.path.join(scratch, "state")
    os.makedirs(src)
    base = dt.datetime(2020, 1, 1, 9)
    # Made-up deliveries: each instrument gets two periods in turn, 20 minutes apart, and one row an hour later.
    rows = [(f"I{i}", dt.date(2019, 3 + 3 * (k % 2), 30), base + dt.timedelta(minutes=m))
            for i in range(30) for k, m in enumerate((0, 20, 40, 100))]
    pd.DataFrame(rows, columns=["instrument", "period_date", "fetched_at"]).to_parquet(
        os.path.join(src, "holdings_history_0.parquet"), index=False, coerce_timestamps="us")
    run_to_end(monitors.start_fetch_sessions(history_stream(spark, src), st, os.path.join(scratch, "ck")))
    got = monitors.fetch_sessions(spark, st)
    assert got.rdd.getNumPartitions() == 10  # 90 stored rows: a session's periods
    assert sorted((r.instrument, r.session_start, r.session_end, r.rows, r.periods) for r in got.collect()) == sorted(
        x for i in range(30) for x in ((f"I{i}", base, base + dt.timedelta(minutes=40), 3, 2),
                                       (f"I{i}", base + dt.timedelta(minutes=100), base + dt.timedelta(minutes=100), 1, 1)))
