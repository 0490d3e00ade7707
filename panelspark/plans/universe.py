"""The curated ISIN universe, request batches, check digits and report-request manifests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.functions.isin import is_isin, isin_check_digit
from panelspark.functions.text import normalize_id, trim_edges
from panelspark.operators.checks import require_rows
from panelspark.operators.ranking import global_row_number
from panelspark.sources.tables import read_table

REQUEST_BATCH_SIZE = 20
# Example report-download address; '%s' is replaced by the company identifier.
REPORT_URL_TEMPLATE = "https://example.com/reports?id=%s"


# SQL definitions (DuckDB dialect) of queries plain SQL can state; tests compare the jobs with them.
# Report-request URLs, one per listed non-empty identifier.
REPORT_REQUEST_MANIFEST_SQL = r"""
SELECT list_row, trim(company_id, E' \t\n\r\x0B\x0C ') AS company_id,
       'https://example.com/reports?id=' || trim(company_id, E' \t\n\r\x0B\x0C ') AS url
FROM company_ids
WHERE company_id IS NOT NULL AND trim(company_id, E' \t\n\r\x0B\x0C ') <> ''
"""

# Cleaned, distinct, well-formed ISINs with the first list row giving each.
LOAD_UNIVERSE_SQL = r"""
SELECT upper(trim(raw_isin, E' \t\n\r\x0B\x0C ')) AS isin, min(list_row) AS first_row
FROM isin_universe
WHERE raw_isin IS NOT NULL
  AND regexp_full_match(upper(trim(raw_isin, E' \t\n\r\x0B\x0C ')),
                        '[A-Z]{2}[A-Z0-9]{9}[0-9]')
GROUP BY 1
"""

# Expected ISIN check digit of each cleaned universe ISIN and whether it matches.
ISIN_CHECK_DIGIT_AUDIT_SQL = r"""
WITH un AS (
  SELECT DISTINCT upper(trim(raw_isin, E' \t\n\r\x0B\x0C ')) AS isin
  FROM isin_universe
  WHERE raw_isin IS NOT NULL
    AND regexp_full_match(upper(trim(raw_isin, E' \t\n\r\x0B\x0C ')), '[A-Z]{2}[A-Z0-9]{9}[0-9]')),
d AS (
  SELECT isin,
         reverse(array_to_string(list_transform(string_split(substr(isin, 1, 11), ''),
             lambda c: CASE WHEN c BETWEEN '0' AND '9' THEN c ELSE CAST(ascii(c) - 55 AS VARCHAR) END), '')) AS r
  FROM un),
s AS (
  SELECT isin,
         list_sum(list_transform(string_split(r, ''), lambda x, i:
             CASE WHEN i % 2 = 1
                  THEN CASE WHEN CAST(x AS INTEGER) * 2 > 9 THEN CAST(x AS INTEGER) * 2 - 9
                            ELSE CAST(x AS INTEGER) * 2 END
                  ELSE CAST(x AS INTEGER) END)) AS total
  FROM d)
SELECT isin, CAST((10 - total % 10) % 10 AS INTEGER) AS expected_digit,
       (10 - total % 10) % 10 = CAST(substr(isin, 12, 1) AS INTEGER) AS valid
FROM s
"""

# Cleaned ISINs in first-seen order, twenty per request batch.
BATCH_UNIVERSE_REQUESTS_SQL = r"""
WITH u AS (
  SELECT upper(trim(raw_isin, E' \t\n\r\x0B\x0C ')) AS isin, min(list_row) AS first_row
  FROM isin_universe
  WHERE raw_isin IS NOT NULL
    AND regexp_full_match(upper(trim(raw_isin, E' \t\n\r\x0B\x0C ')),
                          '[A-Z]{2}[A-Z0-9]{9}[0-9]')
  GROUP BY 1),
r AS (SELECT isin, row_number() OVER (ORDER BY first_row, isin) AS rn FROM u)
SELECT CAST((rn - 1) // 20 AS INTEGER) AS batch, CAST(count(*) AS INTEGER) AS keys,
       arg_min(isin, rn) AS first_isin, arg_max(isin, rn) AS last_isin,
       list(isin ORDER BY rn) AS isins
FROM r GROUP BY 1
"""


def clean_universe(raw: DataFrame, id_col: str = "raw_isin", order_col: str = "list_row") -> DataFrame:
    """Distinct well-formed ISINs (trimmed, upper-cased) with the first list row giving each."""
    isin = normalize_id(id_col)
    return (raw.where(F.col(id_col).isNotNull())
            .select(isin.alias("isin"), F.col(order_col).alias("_order"))
            .where(is_isin("isin"))
            .groupBy("isin").agg(F.min("_order").alias("first_row")))


def load_universe(raw: DataFrame, require_nonempty: bool = True, **kwargs) -> DataFrame:
    """``clean_universe``, failing with a clear error when no valid ISIN remains."""
    universe = clean_universe(raw, **kwargs)
    if require_nonempty:
        require_rows(universe, 1, "cleaned ISIN universe (no valid ISIN in the list)")
    return universe


def batch_universe_requests(universe: DataFrame, size: int = REQUEST_BATCH_SIZE) -> DataFrame:
    """Consecutive batches of ``size`` ISINs in first-seen order, numbered from 0.

    Columns: batch, keys, first_isin, last_isin, isins. Each group holds at most ``size``
    ISINs, so collecting a batch's list is bounded.
    """
    numbered = global_row_number(universe, [F.col("first_row").asc(), F.col("isin").asc()], "_rn")
    batched = numbered.withColumn("batch", F.floor((F.col("_rn") - 1) / size).cast("int"))
    grouped = batched.groupBy("batch").agg(
        F.array_sort(F.collect_list(F.struct("_rn", "isin"))).alias("_items"))
    isins = F.transform("_items", lambda x: x["isin"])
    return grouped.select(
        "batch", F.size("_items").cast("int").alias("keys"),
        F.get(isins, 0).alias("first_isin"), F.element_at(isins, -1).alias("last_isin"),
        isins.alias("isins"))


def isin_check_digit_audit(universe: DataFrame) -> DataFrame:
    """Expected check digit of each universe ISIN and whether the twelfth character matches."""
    expected = isin_check_digit("isin")
    return universe.select(
        "isin", expected.alias("expected_digit"),
        (expected == F.substring("isin", 12, 1).cast("int")).alias("valid"))


def report_request_manifest(company_ids: DataFrame, template: str = REPORT_URL_TEMPLATE,
                            id_col: str = "company_id") -> DataFrame:
    """One request URL per listed company identifier (trimmed, non-empty), repeats kept."""
    if "%s" not in template:
        raise ValueError("the URL template needs one '%s' placeholder")
    prefix, suffix = template.split("%s", 1)
    cid = trim_edges(id_col)
    return (company_ids.select("list_row", cid.alias("company_id"))
            .where(F.col("company_id").isNotNull() & (F.col("company_id") != ""))
            .select("list_row", "company_id",
                    F.concat(F.lit(prefix), F.col("company_id"), F.lit(suffix)).alias("url")))


# Jobs over a data folder -------------------------------------------------------------------

def universe_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_universe(read_table(spark, data_dir, "isin_universe"))


def run_load_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    return universe_of(spark, data_dir)


def run_batch_universe_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return batch_universe_requests(universe_of(spark, data_dir))


def run_isin_check_digit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return isin_check_digit_audit(universe_of(spark, data_dir))


def run_report_request_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_request_manifest(read_table(spark, data_dir, "company_ids"))
