"""Holdings history: canonical ingest, year-end snapshots with a quarterly fallback, totals.

The provider's history has one row per holding served under a quarter-end ``period_date``.
A snapshot for year Y takes the universe's rows served under Y-12-31; when the year has none
at all it falls back to all of Y's quarterly rows and keeps each ISIN's latest report date.

Scale notes: every whole-year condition (has a year-end row, all dates null, all shares null,
all types blank) is a partial aggregate with one row per year, joined back as a broadcast of
at most one row per calendar year. Per-ISIN maxima are aggregated and joined back rather than
computed with windows, so a hot instrument never lands in a single task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelspark.functions.dates import parse_date_text, year_end
from panelspark.functions.numbers import NUMBER, parse_number
from panelspark.functions.text import coalesce_id, normalize_id, trim_edges
from panelspark.operators.checks import require_columns
from panelspark.operators.intervals import latest_before
from panelspark.operators.latest import latest_per_key
from panelspark.plans.universe import universe_of
from panelspark.session import materialize, store_columns
from panelspark.sources.tables import REQUIRED_COLUMNS, read_table

FIRST_YEAR, LAST_YEAR = 2000, 2024
CANONICAL_COLUMNS = ["instrument", "period_date", "isin", "holdings_date", "earliest_date",
                     "prev_date", "cons_filing_date", "investor_type", "shares_held", "fetched_at"]
SNAPSHOT_COLUMNS = ["asof_date", "isin", "date", "earliest_date", "prev_date", "cons_filing_date",
                    "investor_type", "shares_held", "used_fallback"]
RAW_COLUMNS = REQUIRED_COLUMNS["holdings_history"]

# Labels a provider reply may use for each holdings field, in order of preference; the
# history table's own column name comes last.
PROVIDER_ALIASES = {
    "instrument": ["Instrument"],
    "holdings_date": ["TR.HoldingsDate", "Holdings Date", "Date"],
    "earliest_holdings_date": ["TR.EarliestHoldingsDate", "Earliest Holdings Date"],
    "prev_holdings_date": ["TR.prevHoldingsDate", "Previous Holdings Date", "Prev Holdings Date"],
    "cons_filing_date": ["TR.ConsHoldFilingDate", "Consolidated Holdings Filing Date",
                         "Cons Hold Filing Date"],
    "shares_held": ["TR.SharesHeld", "Investor Shares Held"],
    "investor_type": ["TR.InvestorType", "Investor Type", "Investor Type Description"],
    "isin": ["TR.ISIN", "ISIN", "ISIN Code"],
}


# SQL definitions (DuckDB dialect) of queries plain SQL can state; tests compare the jobs with them.
# Distinct (instrument, isin) pairs and the ISIN the snapshots resolve each to.
ISIN_RESOLUTION_SQL = r"""
SELECT instrument, isin,
       coalesce(nullif(upper(trim(isin, E' \t\n\r\x0B\x0C ')), ''),
                upper(trim(instrument, E' \t\n\r\x0B\x0C '))) AS resolved_isin,
       coalesce(nullif(upper(trim(isin, E' \t\n\r\x0B\x0C ')), ''),
                upper(trim(instrument, E' \t\n\r\x0B\x0C ')))
         <> upper(trim(instrument, E' \t\n\r\x0B\x0C ')) AS differs,
       count(*) AS rows
FROM holdings_history GROUP BY instrument, isin
"""

# Investor types as stored, with trimmed text, blankness, rows and distinct instruments.
INVESTOR_TYPE_PROFILE_SQL = r"""
SELECT investor_type, trim(investor_type, E' \t\n\r\x0B\x0C ') AS trimmed,
       coalesce(trim(investor_type, E' \t\n\r\x0B\x0C ') = '', false) AS is_blank,
       count(*) AS rows, count(DISTINCT instrument) AS instruments
FROM holdings_history GROUP BY investor_type
"""

# Per period: rows, distinct rows, repeated distinct rows and surplus copies.
HOLDINGS_DUPLICATE_AUDIT_SQL = r"""
WITH copies AS (
  SELECT period_date, count(*) AS c FROM holdings_history
  GROUP BY instrument, period_date, isin, holdings_date, earliest_holdings_date,
           prev_holdings_date, cons_filing_date, investor_type, shares_held, fetched_at)
SELECT period_date, CAST(sum(c) AS BIGINT) AS rows, count(*) AS distinct_rows,
       count(*) FILTER (WHERE c > 1) AS duplicate_groups,
       CAST(sum(c) - count(*) AS BIGINT) AS extra_rows
FROM copies GROUP BY period_date
"""

# Distinct share texts that are not finite plain decimals, with their counts.
SHARES_PARSE_FAILURES_SQL = r"""
SELECT shares_held AS text, count(*) AS occurrences
FROM holdings_history
WHERE shares_held IS NOT NULL
GROUP BY shares_held
HAVING NOT regexp_full_match(trim(shares_held, E' \t\n\r\x0B\x0C '),
                             '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
    OR coalesce(NOT isfinite(TRY_CAST(trim(shares_held, E' \t\n\r\x0B\x0C ') AS DOUBLE)), true)
"""

# Per period: rows, first and last fetch, lower-median and maximum delay, rows after the next
# quarter end.
ARRIVAL_DELAY_PROFILE_SQL = r"""
WITH d AS (
  SELECT period_date, fetched_at,
         date_diff('day', period_date, CAST(fetched_at AS DATE)) AS delay,
         last_day(make_date(year(period_date), quarter(period_date) * 3, 1)) AS qe
  FROM holdings_history)
SELECT period_date, count(*) AS rows, min(fetched_at) AS first_fetched_at,
       max(fetched_at) AS last_fetched_at,
       CAST(quantile_disc(delay, 0.5) AS INTEGER) AS median_delay_days,
       CAST(max(delay) AS INTEGER) AS max_delay_days,
       count(*) FILTER (WHERE CAST(fetched_at AS DATE) >=
           CASE WHEN qe > period_date THEN qe ELSE last_day(qe + INTERVAL 3 MONTH) END)
         AS rows_after_next_period
FROM d GROUP BY period_date
"""

# Each distinct holdings date text and how it parses under the three layouts.
HOLDINGS_DATE_PARSING_SQL = r"""
WITH t AS (
  SELECT holdings_date AS text, trim(holdings_date, E' \t\n\r\x0B\x0C ') AS s
  FROM holdings_history WHERE holdings_date IS NOT NULL)
SELECT text,
  CASE WHEN regexp_full_match(s, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN try_strptime(s, '%Y-%m-%d')
       WHEN regexp_full_match(s, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(s, '%Y-%m-%d %H:%M:%S')
       WHEN regexp_full_match(s, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
         THEN try_strptime(s, '%m/%d/%Y')
       WHEN regexp_full_match(s, '(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)-[0-9]{2}-[0-9]{4}')
         THEN try_strptime(s, '%b-%d-%Y')
  END AS parsed,
  count(*) AS rows
FROM t GROUP BY text, s
"""

# Universe rows served under a year end from 2000 to 2024, stored values unchanged.
YEAR_END_PRIMARY_ROWS_SQL = r"""
SELECT period_date AS asof_date, instrument, isin, holdings_date, earliest_holdings_date,
       prev_holdings_date, cons_filing_date, investor_type, shares_held, fetched_at
FROM holdings_history
WHERE month(period_date) = 12 AND day(period_date) = 31 AND year(period_date) BETWEEN 2000 AND 2024
  AND upper(trim(instrument, E' \t\n\r\x0B\x0C ')) IN (
  SELECT upper(trim(raw_isin, E' \t\n\r\x0B\x0C ')) AS isin
  FROM isin_universe
  WHERE raw_isin IS NOT NULL
    AND regexp_full_match(upper(trim(raw_isin, E' \t\n\r\x0B\x0C ')), '[A-Z]{2}[A-Z0-9]{9}[0-9]'))
"""

# All of a year's universe rows, for years without any year-end universe row.
FALLBACK_QUARTER_ROWS_SQL = r"""
WITH r AS (
  SELECT * FROM holdings_history
  WHERE year(period_date) BETWEEN 2000 AND 2024
    AND upper(trim(instrument, E' \t\n\r\x0B\x0C ')) IN (
  SELECT upper(trim(raw_isin, E' \t\n\r\x0B\x0C ')) AS isin
  FROM isin_universe
  WHERE raw_isin IS NOT NULL
    AND regexp_full_match(upper(trim(raw_isin, E' \t\n\r\x0B\x0C ')), '[A-Z]{2}[A-Z0-9]{9}[0-9]'))),
y AS (SELECT DISTINCT year(period_date) AS y FROM r WHERE month(period_date) = 12 AND day(period_date) = 31)
SELECT make_date(year(period_date), 12, 31) AS asof_date, instrument, period_date, isin,
       holdings_date, investor_type, shares_held, fetched_at
FROM r WHERE year(period_date) NOT IN (SELECT y FROM y)
"""

# Instruments holding at least 1% of all rows, counted exactly.
HEAVY_HITTER_INSTRUMENTS_SQL = r"""
WITH c AS (SELECT instrument, count(*) AS n FROM holdings_history GROUP BY instrument),
     t AS (SELECT count(*) AS total FROM holdings_history)
SELECT instrument, n AS approx_rows, n / total AS share FROM c, t WHERE n >= 0.01 * total
"""


# Canonical table ---------------------------------------------------------------------------

def normalize_holdings(history: DataFrame) -> DataFrame:
    """Typed canonical rows, one per input row: IDs resolved, dates and share counts parsed.

    Bad values become null; nothing here can fail a job.
    """
    require_columns(history, RAW_COLUMNS, what="holdings history")
    return history.select(*_canonical_columns())


def _canonical_columns() -> list[Column]:
    """Canonical columns as expressions over the raw history columns."""
    return [
        normalize_id("instrument").alias("instrument"), F.col("period_date"),
        coalesce_id("isin", "instrument").alias("isin"),
        parse_date_text("holdings_date").alias("holdings_date"),
        parse_date_text("earliest_holdings_date").alias("earliest_date"),
        parse_date_text("prev_holdings_date").alias("prev_date"),
        parse_date_text("cons_filing_date").alias("cons_filing_date"),
        F.col("investor_type"), parse_number("shares_held").alias("shares_held"),
        F.col("fetched_at")]


def _quarantine_reason(history: DataFrame) -> Column:
    """Why a raw row cannot be fully parsed (null when it can)."""
    def failed(raw: str, parsed: Column) -> Column:
        text = trim_edges(raw)
        return text.isNotNull() & (text != "") & parsed.isNull()

    bad_shares = failed("shares_held", parse_number("shares_held"))
    bad_date = failed("holdings_date", parse_date_text("holdings_date"))
    reason = F.concat_ws("; ", F.when(bad_shares, F.lit("unparseable shares_held")),
                         F.when(bad_date, F.lit("unparseable holdings_date")))
    return F.when(bad_shares | bad_date, reason)


def quarantine_rows(history: DataFrame) -> DataFrame:
    """Raw rows whose non-empty shares_held or holdings_date text does not parse, with reasons."""
    reason = _quarantine_reason(history)
    return history.where(reason.isNotNull()).select(*RAW_COLUMNS, reason.alias("reason"))


def with_period_year(df: DataFrame) -> DataFrame:
    return df.withColumn("period_year", F.year("period_date"))


def flagged_holdings(history: DataFrame) -> DataFrame:
    """Canonical rows; those that cannot be fully parsed carry the raw row and the reason in ``_quarantine``."""
    require_columns(history, RAW_COLUMNS, what="holdings history")
    reason = _quarantine_reason(history)
    raw = F.struct(*[F.col(c) for c in RAW_COLUMNS], reason.alias("reason"))
    return history.select(*_canonical_columns(), F.when(reason.isNotNull(), raw).alias("_quarantine"))


def write_canonical(history: DataFrame, out_dir: str, mode: str = "overwrite") -> dict[str, str]:
    """Write the canonical table partitioned by period year, and the quarantine table.

    One pass parses every row: the canonical rows carry, for unparseable rows only, the raw
    row and the reason in a nullable ``_quarantine`` column. The quarantine table is then read
    back from that column (a small, pushed-down read) instead of parsing the history twice.
    """
    canonical_path = f"{out_dir}/canonical"
    quarantine_path = f"{out_dir}/quarantine"
    # Rows are dealt by year first, large years over several tasks, so that files follow the data.
    dealt = with_period_year(flagged_holdings(history)).hint("rebalance", "period_year")
    dealt.write.mode(mode).partitionBy("period_year").parquet(canonical_path)
    spark = history.sparkSession
    (spark.read.parquet(canonical_path).where(F.col("_quarantine").isNotNull())
     .select("_quarantine.*").write.mode(mode).parquet(quarantine_path))
    return {"canonical": canonical_path, "quarantine": quarantine_path}


def read_canonical(spark: SparkSession, path: str) -> DataFrame:
    """The canonical table written by ``write_canonical``, in canonical column order."""
    return spark.read.parquet(path).select(*CANONICAL_COLUMNS)


def history_from_reply(reply: DataFrame, period_col: str = "asof_date",
                       fetched_col: str | None = None) -> DataFrame:
    """A provider reply (provider labels) in the history layout the snapshot jobs read.

    Labels are mapped with ``PROVIDER_ALIASES`` (aliases of one field coalesced in order); the
    request's date becomes ``period_date``; absent fields become null text. Requires an
    instrument, shares and investor type label, checked on the schema only.
    """
    from panelspark.operators.columns import rename_aliases
    renamed = rename_aliases(reply, {k: [*v, k] for k, v in PROVIDER_ALIASES.items()})
    require_columns(renamed, ["instrument", "shares_held", "investor_type"], what="provider reply")
    fetched = F.col(fetched_col) if fetched_col else F.current_timestamp().cast("timestamp_ntz")
    cols = []
    for c in RAW_COLUMNS:
        if c == "period_date":
            cols.append(F.col(period_col).cast("date").alias(c))
        elif c == "fetched_at":
            cols.append(fetched.alias(c))
        elif c in renamed.columns:
            cols.append(F.col(c).cast("string").alias(c))
        else:
            cols.append(F.lit(None).cast("string").alias(c))
    return renamed.select(*cols)


# Profiles of the raw history ---------------------------------------------------------------

def holdings_date_parsing(history: DataFrame) -> DataFrame:
    """Each distinct holdings date text, how it parses and how often it occurs.

    Texts are grouped first, so each distinct text is parsed once.
    """
    g = (history.where(F.col("holdings_date").isNotNull())
         .groupBy(F.col("holdings_date").alias("text")).agg(F.count(F.lit(1)).alias("rows")))
    return g.select("text", parse_date_text("text").alias("parsed"), "rows")


def shares_parse_failures(history: DataFrame) -> DataFrame:
    """Distinct non-null share texts that are not finite numbers, with their counts."""
    g = (history.where(F.col("shares_held").isNotNull())
         .groupBy(F.col("shares_held").alias("text")).agg(F.count(F.lit(1)).alias("occurrences")))
    return g.where(~trim_edges("text").rlike(NUMBER))


def isin_resolution(history: DataFrame) -> DataFrame:
    """Each stored (instrument, isin) pair and the ISIN the snapshots resolve it to."""
    g = history.groupBy("instrument", "isin").agg(F.count(F.lit(1)).alias("rows"))
    resolved = coalesce_id("isin", "instrument")
    return g.select("instrument", "isin", resolved.alias("resolved_isin"),
                    (resolved != normalize_id("instrument")).alias("differs"), "rows")


def investor_type_profile(history: DataFrame) -> DataFrame:
    """Each stored investor type: its trimmed text, blankness, rows and instruments."""
    g = history.groupBy("investor_type").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("instrument").alias("instruments"))
    trimmed = trim_edges("investor_type")
    return g.select("investor_type", trimmed.alias("trimmed"),
                    F.coalesce(trimmed == "", F.lit(False)).alias("is_blank"), "rows",
                    "instruments")


def holdings_duplicate_audit(history: DataFrame) -> DataFrame:
    """Per period: rows, distinct rows, repeated distinct rows and surplus copies.

    Rows are compared by a SHA-256 digest of all their values. Most rows are distinct, so a task keeps
    one entry for nearly each of its rows, and whole rows would take several times the memory.
    """
    # Each value comes with its length, so that no two different rows give one text.
    texts = [F.col(c).cast("string") for c in RAW_COLUMNS if c != "period_date"]
    row = F.concat(*[F.coalesce(F.concat(F.length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])
    copies = (history.select("period_date", F.unhex(F.sha2(row, 256)).alias("_row"))
              .groupBy("period_date", "_row").agg(F.count(F.lit(1)).alias("_copies")))
    g = copies.groupBy("period_date").agg(
        F.sum("_copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"),
        F.count(F.when(F.col("_copies") > 1, 1)).alias("duplicate_groups"))
    return g.select("period_date", F.col("rows").cast("bigint"), "distinct_rows",
                    "duplicate_groups", (F.col("rows") - F.col("distinct_rows")).alias("extra_rows"))


def next_quarter_end(d: Column) -> Column:
    """The first calendar quarter end strictly after date ``d``."""
    this_end = F.last_day(F.make_date(F.year(d), F.quarter(d) * 3, F.lit(1)))
    return F.when(this_end > d, this_end).otherwise(F.last_day(F.add_months(this_end, 3)))


def arrival_delay_profile(history: DataFrame) -> DataFrame:
    """Per period: rows, first and last fetch, lower-median and maximum delay in days, late rows.

    The lower median is an exact ``percentile_disc``, whose state per period is one counter per
    distinct delay, so it stays bounded however many rows a period has.
    """
    delay = F.datediff(F.to_date("fetched_at"), F.col("period_date"))
    df = history.select("period_date", "fetched_at", delay.alias("delay"),
                        (F.to_date("fetched_at") >= next_quarter_end(F.col("period_date")))
                        .alias("after_next"))
    g = df.groupBy("period_date").agg(
        F.count(F.lit(1)).alias("rows"), F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY delay)").alias("median_delay_days"),
        F.max("delay").alias("max_delay_days"),
        F.count(F.when(F.col("after_next"), 1)).alias("rows_after_next_period"))
    return g.select("period_date", "rows", "first_fetched_at", "last_fetched_at",
                    F.col("median_delay_days").cast("int"), F.col("max_delay_days").cast("int"),
                    "rows_after_next_period")


def heavy_hitter_instruments(history: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Instruments holding at least ``min_share`` of all rows, with counts and shares.

    Counting per instrument is a map-side combined aggregate, so the hot instrument costs one
    partial row per task; the counts are exact, well within the tolerance of an estimate. The
    total is a scalar subquery.
    """
    total = history.select(F.count(F.lit(1))).scalar()
    counts = history.groupBy("instrument").agg(F.count(F.lit(1)).alias("approx_rows"))
    return (counts.where(F.col("approx_rows") >= F.lit(min_share) * total)
            .select("instrument", "approx_rows", (F.col("approx_rows") / total).alias("share")))


# Analytics over the canonical table --------------------------------------------------------

def quarterly_share_totals(canonical: DataFrame) -> DataFrame:
    """Per period, resolved ISIN and investor type: rows, valued rows and the share total."""
    return canonical.groupBy("period_date", "isin", "investor_type").agg(
        F.count(F.lit(1)).alias("rows"), F.count("shares_held").alias("valued_rows"),
        F.sum("shares_held").alias("shares_total"))


def rolling_four_quarter_average(canonical: DataFrame) -> DataFrame:
    """Each ISIN's quarter total and its trailing average over four calendar quarters.

    Rows are first aggregated to one per ISIN and quarter, so the window sees at most one row
    per quarter of an ISIN, however many holdings it has.
    """
    q = (canonical.groupBy("isin", "period_date").agg(F.sum("shares_held").alias("quarter_total"))
         .where(F.col("quarter_total").isNotNull())
         .withColumn("_q", F.year("period_date") * 4 + F.quarter("period_date")))
    w = Window.partitionBy("isin").orderBy("_q").rangeBetween(-3, 0)
    return q.select("isin", "period_date", "quarter_total",
                    F.avg("quarter_total").over(w).alias("avg_4q"),
                    F.count("quarter_total").over(w).cast("int").alias("quarters_used"))


def latest_holdings_per_isin(canonical: DataFrame) -> DataFrame:
    """Rows on each ISIN's greatest holdings date over the whole history, ties kept."""
    latest = latest_per_key(canonical.where(F.col("holdings_date").isNotNull()), ["isin"],
                            "holdings_date")
    return latest.select("isin", "holdings_date", "period_date", "investor_type", "shares_held")


def approx_distinct_isins_by_year(canonical: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per period year: exact rows and a HyperLogLog++ estimate of distinct resolved ISINs."""
    return canonical.groupBy(F.year("period_date").alias("year")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("isin", rsd).alias("approx_isins"))


def approx_shares_quantiles(canonical: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per investor type: rows with shares and approximate 0.5 and 0.9 quantiles.

    ``percentile_approx`` keeps a bounded sketch per group (relative rank error 1/accuracy)
    instead of sorting the group.
    """
    q = F.percentile_approx("shares_held", [0.5, 0.9], accuracy)
    g = canonical.where(F.col("shares_held").isNotNull()).groupBy("investor_type").agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return g.select("investor_type", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


# Snapshots ---------------------------------------------------------------------------------

def year_end_dates(lo: int = FIRST_YEAR, hi: int = LAST_YEAR) -> list[dt.date]:
    return [dt.date(y, 12, 31) for y in range(lo, hi + 1)]


def in_universe(history: DataFrame, universe: DataFrame) -> DataFrame:
    """History rows whose trimmed, upper-cased instrument is a universe ISIN (semi-join)."""
    keys = universe.select(F.col("isin").alias("_universe_isin"))
    return history.join(keys, normalize_id(history["instrument"]) == keys["_universe_isin"],
                        "left_semi")


def year_end_primary_rows(history: DataFrame, universe: DataFrame, lo: int = FIRST_YEAR,
                          hi: int = LAST_YEAR) -> DataFrame:
    """Universe rows served under a year end from ``lo`` to ``hi``, stored values unchanged."""
    rows = in_universe(history.where(F.col("period_date").isin(year_end_dates(lo, hi))), universe)
    return rows.select(F.col("period_date").alias("asof_date"), *[
        c for c in RAW_COLUMNS if c not in ("period_date",)])


def _selected_rows(history: DataFrame, universe: DataFrame, lo: int, hi: int,
                   per_key_fallback: bool = False) -> DataFrame:
    """Rows a year's snapshot starts from, with asof_date and used_fallback.

    By default one year-end row anywhere in the universe suppresses the year's fallback for
    every ISIN; ``per_key_fallback`` decides per instrument instead.
    """
    in_range = history.where(F.col("period_date").between(dt.date(lo, 1, 1), dt.date(hi, 12, 31)))
    rows = (in_universe(in_range, universe)
            .withColumn("asof_date", year_end(F.year("period_date")))
            .withColumn("_is_year_end", F.col("period_date") == F.col("asof_date")))
    if per_key_fallback:
        rows = rows.withColumn("_key", normalize_id("instrument"))
        flags = rows.groupBy("asof_date", "_key").agg(F.max("_is_year_end").alias("_has_year_end"))
        selected = rows.join(flags, ["asof_date", "_key"]).drop("_key")
    else:
        years = rows.groupBy("asof_date").agg(F.max("_is_year_end").alias("_has_year_end"))
        # At most one row per calendar year: a proven bound for the broadcast.
        selected = rows.join(F.broadcast(years), "asof_date")
    selected = (selected.where(F.col("_is_year_end") | ~F.col("_has_year_end"))
                .withColumn("used_fallback", ~F.col("_has_year_end")))
    return selected.drop("_is_year_end", "_has_year_end")


def fallback_quarter_rows(history: DataFrame, universe: DataFrame, lo: int = FIRST_YEAR,
                          hi: int = LAST_YEAR) -> DataFrame:
    """For years without any year-end universe row, all of that year's universe rows."""
    selected = _selected_rows(history, universe, lo, hi).where("used_fallback")
    return selected.select("asof_date", "instrument", "period_date", "isin", "holdings_date",
                           "investor_type", "shares_held", "fetched_at")


def snapshot_inputs(history: DataFrame, universe: DataFrame, lo: int = FIRST_YEAR,
                    hi: int = LAST_YEAR, per_key_fallback: bool = False) -> DataFrame:
    """The typed rows every snapshot year starts from, materialised once.

    Universe rows of each year's selection (year-end rows, or all the year's rows when it has
    none) with parsed dates and shares and the resolved ISIN. Every snapshot output and status
    check is an aggregate or join over this table, so the raw history is read once for the
    selection (plus a two-column pass for the year-end flags), not once per consumer.
    """
    s = _selected_rows(history, universe, lo, hi, per_key_fallback)
    typed = s.select(
        "asof_date", "used_fallback", coalesce_id("isin", "instrument").alias("isin"),
        parse_date_text("holdings_date").alias("date"),
        parse_date_text("earliest_holdings_date").alias("earliest_date"),
        parse_date_text("prev_holdings_date").alias("prev_date"),
        parse_date_text("cons_filing_date").alias("cons_filing_date"),
        "investor_type", parse_number("shares_held").alias("shares_held"))
    return store_columns(typed)


def _year_checks(typed: DataFrame) -> DataFrame:
    """One row per selected year: counts behind the status checks."""
    nonblank = F.col("investor_type").isNull() | (trim_edges("investor_type") != "")
    return typed.groupBy("asof_date").agg(
        F.max("used_fallback").alias("used_fallback"),
        F.count(F.lit(1)).alias("input_rows"), F.count("date").alias("_dated"),
        F.count("shares_held").alias("_valued"), F.count(F.when(nonblank, 1)).alias("_typed"))


def _error(input_rows: Column, valued: Column, typed: Column) -> Column:
    return (F.when(F.coalesce(input_rows, F.lit(0)) == 0, "no_rows")
            .when(valued == 0, "all_shares_null")
            .when(typed == 0, "all_types_blank"))


def holdings_snapshots(history: DataFrame, universe: DataFrame, lo: int = FIRST_YEAR,
                       hi: int = LAST_YEAR, typed: DataFrame | None = None) -> DataFrame:
    """Year-end snapshots for ``lo``..``hi`` over the universe, failed years left out."""
    typed = typed if typed is not None else snapshot_inputs(history, universe, lo, hi)
    checks = _year_checks(typed).where(
        _error(F.col("input_rows"), F.col("_valued"), F.col("_typed")).isNull())
    good = typed.join(F.broadcast(checks.select("asof_date", "_dated")), "asof_date")
    good = good.withColumn("date", F.when(F.col("_dated") == 0, F.col("asof_date").cast(
        "timestamp_ntz")).otherwise(F.col("date"))).drop("_dated")
    direct = good.where(~F.col("used_fallback"))
    fallback = latest_per_key(good.where("used_fallback"), ["asof_date", "isin"], "date")
    return direct.unionByName(fallback).select(*SNAPSHOT_COLUMNS)


def snapshot_years(typed: DataFrame) -> DataFrame:
    """(asof_date) of the years that get a snapshot, from ``snapshot_inputs``."""
    return _year_checks(typed).where(_error(F.col("input_rows"), F.col("_valued"), F.col("_typed")).isNull()).select("asof_date")


def snapshot_year_status(history: DataFrame, universe: DataFrame, lo: int = FIRST_YEAR,
                         hi: int = LAST_YEAR, snapshots: DataFrame | None = None,
                         typed: DataFrame | None = None) -> DataFrame:
    """One row per year end: ok, used_fallback, input and output rows, first error."""
    spark = history.sparkSession
    typed = typed if typed is not None else snapshot_inputs(history, universe, lo, hi)
    checks = _year_checks(typed)
    if snapshots is None:
        snapshots = holdings_snapshots(history, universe, lo, hi, typed=typed)
    out = snapshots.groupBy("asof_date").agg(F.count(F.lit(1)).alias("output_rows"))
    calendar = spark.range(lo, hi + 1).select(year_end(F.col("id").cast("int")).alias("asof_date"))
    status = calendar.join(checks, "asof_date", "left").join(out, "asof_date", "left")
    error = _error(F.col("input_rows"), F.col("_valued"), F.col("_typed"))
    return status.select(
        "asof_date", error.isNull().alias("ok"),
        F.coalesce("used_fallback", F.lit(True)).alias("used_fallback"),
        F.coalesce("input_rows", F.lit(0)).cast("bigint").alias("input_rows"),
        F.when(error.isNull(), F.coalesce("output_rows", F.lit(0))).otherwise(F.lit(0))
        .cast("bigint").alias("output_rows"),
        error.alias("error"))


def holdings_by_type(snapshots: DataFrame) -> DataFrame:
    """Shares per year end, ISIN and investor type; a group of only nulls totals 0."""
    return snapshots.groupBy("asof_date", "isin", "investor_type").agg(
        F.coalesce(F.sum("shares_held"), F.lit(0.0)).alias("shares_total"))


def ownership_mix_by_year(by_type: DataFrame) -> DataFrame:
    """Per year end and investor type: ISINs, shares and the type's share of the year."""
    g = by_type.groupBy("asof_date", "investor_type").agg(
        F.count_distinct("isin").alias("isins"), F.sum("shares_total").alias("shares_total"))
    # The aggregate has one row per year and type, so this window is small.
    year_total = F.sum("shares_total").over(Window.partitionBy("asof_date"))
    return g.select("asof_date", "investor_type", "isins", "shares_total",
                    F.when(year_total != 0, F.col("shares_total") / year_total)
                    .alias("share_of_year"))


def dominant_investor_type(by_type: DataFrame) -> DataFrame:
    """Per year end and ISIN: the type with most shares (ties to the smallest text), totals."""
    t = F.col("investor_type")
    order = F.when(t.isNotNull(), F.struct((-F.col("shares_total")).alias("neg"), t.alias("t")))
    g = by_type.groupBy("asof_date", "isin").agg(
        F.min_by(F.struct(t.alias("type"), F.col("shares_total").alias("total")), order)
        .alias("_best"),
        F.sum("shares_total").alias("isin_total"), F.count(t).alias("types"))
    return g.where(F.col("types") > 0).select(
        "asof_date", "isin", F.col("_best.type").alias("dominant_type"),
        F.col("_best.total").alias("dominant_total"), "isin_total",
        F.col("types").cast("int").alias("types"))


def top_isins_by_shares(by_type: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` ISINs with the most shares at each year end, ranked from 1.

    Spark plans ``row_number() <= k`` with a partial group limit before the shuffle, so each
    year's ranking only moves ``k`` rows per task.
    """
    totals = by_type.groupBy("asof_date", "isin").agg(F.sum("shares_total").alias("total"))
    w = Window.partitionBy("asof_date").orderBy(F.col("total").desc(), F.col("isin").asc())
    ranked = totals.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("asof_date", F.col("rank").cast("int"), "isin", "total")


def holdings_yoy_change(by_type: DataFrame) -> DataFrame:
    """Each ISIN and type's year-end total against the previous calendar year's total."""
    # At most one row per calendar year in each window.
    year_before = (Window.partitionBy("isin", "investor_type").orderBy(F.year("asof_date")).rangeBetween(-1, -1))
    totals = by_type.withColumn("prev_total", F.max("shares_total").over(year_before))
    return totals.select("asof_date", "isin", "investor_type", "shares_total", "prev_total",
                         (F.col("shares_total") - F.col("prev_total")).alias("change"))


def point_in_time_holdings(canonical: DataFrame, universe: DataFrame, lo: int = FIRST_YEAR,
                           hi: int = LAST_YEAR) -> DataFrame:
    """Per universe ISIN and year end, the rows of its latest report dated on or before it.

    Report dates are reduced to each ISIN's latest date per calendar year; the year ends
    (a fixed calendar) then take the greatest such date at or before them. Only that small
    table is expanded by year end, and the rows join back on (isin, report date).
    """
    spark = canonical.sparkSession
    keys = universe.select(F.col("isin").alias("_u"))
    rows = canonical.join(keys, canonical["instrument"] == keys["_u"], "left_semi").where(
        F.col("holdings_date").isNotNull())
    per_year = rows.groupBy("isin", F.year("holdings_date").alias("_y")).agg(
        F.max("holdings_date").alias("_d"))
    calendar = spark.range(lo, hi + 1).select(F.col("id").cast("int").alias("_year"))
    report = (per_year.join(F.broadcast(calendar), F.col("_y") <= F.col("_year"))
              .groupBy("isin", "_year").agg(F.max("_d").alias("report_date"))
              .select(F.col("isin").alias("_isin"), year_end(F.col("_year")).alias("asof_date"),
                      "report_date"))
    out = rows.join(report, (rows["isin"] == report["_isin"])
                    & (rows["holdings_date"] == report["report_date"]))
    return out.select("asof_date", "isin", "report_date", "period_date", "investor_type",
                      "shares_held")


def daily_totals(canonical: DataFrame) -> DataFrame:
    """Shares held by ISIN and day of the holdings report: isin, day, shares_total, rows.

    Null days are left out; a day with only null share counts totals 0.
    """
    return canonical.where(F.col("holdings_date").isNotNull()).groupBy("isin", F.col("holdings_date").cast("date").alias("day")).agg(
        F.coalesce(F.sum("shares_held"), F.lit(0.0)).alias("shares_total"), F.count(F.lit(1)).alias("rows"))


def holdings_at(canonical: DataFrame, universe: DataFrame, days: list[dt.date]) -> DataFrame:
    """Each universe ISIN's total on its latest report day up to each of ``days``, which may be any.

    Rows are added up by report day before they are matched, so that none is copied for each of the days.
    Pairs without an earlier report are left out. Columns: asof_date, isin, report_day, shares_total, rows.
    """
    keys = universe.select(F.col("isin").alias("instrument"))
    totals = materialize(daily_totals(canonical.join(keys, "instrument", "left_semi")))
    asked = totals.select("isin").distinct().withColumn("day", F.explode(F.array(*map(F.lit, days)).cast("array<date>")))
    found = latest_before(asked, totals, ["isin"], "day", "report_day").withColumnRenamed("day", "asof_date")
    return (found.join(totals.withColumnRenamed("day", "report_day"), ["isin", "report_day"])
            .select("asof_date", "isin", "report_day", "shares_total", "rows"))


def month_ends(lo: int = FIRST_YEAR, hi: int = LAST_YEAR) -> list[dt.date]:
    return [dt.date(y + m // 12, m % 12 + 1, 1) - dt.timedelta(days=1) for y in range(lo, hi + 1) for m in range(1, 13)]


def universe_coverage(universe: DataFrame, history: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Per universe ISIN: history rows, and the snapshot years it appears in."""
    hist = history.groupBy(normalize_id("instrument").alias("isin")).agg(
        F.count(F.lit(1)).alias("history_rows"))
    snap = snapshots.groupBy("isin").agg(
        F.count_distinct(F.year("asof_date")).alias("snapshot_years"),
        F.min(F.year("asof_date")).alias("first_year"), F.max(F.year("asof_date")).alias("last_year"))
    j = universe.join(hist, "isin", "left").join(snap, "isin", "left")
    return j.select("isin", "first_row",
                    F.coalesce("history_rows", F.lit(0)).cast("bigint").alias("history_rows"),
                    F.coalesce("snapshot_years", F.lit(0)).cast("int").alias("snapshot_years"),
                    F.col("first_year").cast("int"), F.col("last_year").cast("int"))


# Jobs over a data folder -------------------------------------------------------------------

def history_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "holdings_history")


def canonical_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize_holdings(history_of(spark, data_dir))


def snapshots_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return holdings_snapshots(history_of(spark, data_dir), universe_of(spark, data_dir))


def by_type_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return holdings_by_type(snapshots_of(spark, data_dir))


def run_normalize_holdings_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest into a fresh work folder (canonical table by period year, quarantine) and read back."""
    from panelspark.session import work_dir
    paths = write_canonical(history_of(spark, data_dir), work_dir(spark, "canonical-holdings"))
    return read_canonical(spark, paths["canonical"])


def run_holdings_date_parsing(spark, data_dir):
    return holdings_date_parsing(history_of(spark, data_dir))


def run_shares_parse_failures(spark, data_dir):
    return shares_parse_failures(history_of(spark, data_dir))


def run_isin_resolution(spark, data_dir):
    return isin_resolution(history_of(spark, data_dir))


def run_investor_type_profile(spark, data_dir):
    return investor_type_profile(history_of(spark, data_dir))


def run_holdings_duplicate_audit(spark, data_dir):
    return holdings_duplicate_audit(history_of(spark, data_dir))


def run_arrival_delay_profile(spark, data_dir):
    return arrival_delay_profile(history_of(spark, data_dir))


def run_heavy_hitter_instruments(spark, data_dir):
    return heavy_hitter_instruments(history_of(spark, data_dir))


def run_quarterly_share_totals(spark, data_dir):
    return quarterly_share_totals(canonical_of(spark, data_dir))


def run_rolling_four_quarter_average(spark, data_dir):
    return rolling_four_quarter_average(canonical_of(spark, data_dir))


def run_latest_holdings_per_isin(spark, data_dir):
    return latest_holdings_per_isin(canonical_of(spark, data_dir))


def run_approx_distinct_isins_by_year(spark, data_dir):
    return approx_distinct_isins_by_year(canonical_of(spark, data_dir))


def run_approx_shares_quantiles(spark, data_dir):
    return approx_shares_quantiles(canonical_of(spark, data_dir))


def run_year_end_primary_rows(spark, data_dir):
    return year_end_primary_rows(history_of(spark, data_dir), universe_of(spark, data_dir))


def run_fallback_quarter_rows(spark, data_dir):
    return fallback_quarter_rows(history_of(spark, data_dir), universe_of(spark, data_dir))


def run_holdings_snapshots(spark, data_dir):
    return snapshots_of(spark, data_dir)


def run_snapshot_year_status(spark, data_dir):
    return snapshot_year_status(history_of(spark, data_dir), universe_of(spark, data_dir))


def run_holdings_by_type(spark, data_dir):
    return by_type_of(spark, data_dir)


def run_ownership_mix_by_year(spark, data_dir):
    return ownership_mix_by_year(by_type_of(spark, data_dir))


def run_dominant_investor_type(spark, data_dir):
    return dominant_investor_type(by_type_of(spark, data_dir))


def run_top_isins_by_shares(spark, data_dir):
    return top_isins_by_shares(by_type_of(spark, data_dir))


def run_holdings_yoy_change(spark, data_dir):
    return holdings_yoy_change(by_type_of(spark, data_dir))


def run_point_in_time_holdings(spark, data_dir):
    return point_in_time_holdings(canonical_of(spark, data_dir), universe_of(spark, data_dir))


def run_month_end_holdings(spark, data_dir):
    """Each universe ISIN's latest known total at every month end."""
    return holdings_at(canonical_of(spark, data_dir), universe_of(spark, data_dir), month_ends())


def run_universe_coverage(spark, data_dir):
    return universe_coverage(universe_of(spark, data_dir), history_of(spark, data_dir),
                             snapshots_of(spark, data_dir))
