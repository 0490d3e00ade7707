"""Companies of statements and filings, which carry no ISIN, linked to securities by name, and what that allows.

The research tables here join data that has no common key otherwise: statements with year-end ownership,
and filings with the ownership before and after them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.functions.text import normalize_id
from panelspark.operators.intervals import events_within, latest_before
from panelspark.plans import filings, financials, holdings, year_panel
from panelspark.plans.universe import universe_of
from panelspark.session import materialize

# Legal forms and the like that may end a company's name.
NAME_ENDINGS = ("AB", "AG", "ASA", "A/S", "CORP", "GMBH", "GROUP", "HOLDING", "INC", "LTD", "NV", "OY", "OYJ", "PLC", "SA", "SPA")


def name_key(name: Column | str) -> Column:
    """What two spellings of a company's name have in common: letters and digits without its legal form."""
    plain = F.regexp_replace(normalize_id(name), r"\.XLSX$", "")
    return F.regexp_replace(F.regexp_replace(plain, f" (?:{'|'.join(NAME_ENDINGS)})$", ""), r"[^\p{L}\p{Nd}]", "")


def company_isin_links(panel: DataFrame, consolidated: DataFrame, securities: DataFrame) -> DataFrame:
    """Each company of the financial ``panel`` and of ``consolidated`` filings with the ISINs of its name.

    A company of the panel must also have the security's country. One without an ISIN keeps one row.
    Columns: source ('statements' or 'filings'), company_name, country (null for filings), isin, isins.
    """
    companies = (panel.select(F.lit("statements").alias("source"), "company_name", "country").distinct()
                 .union(consolidated.where("company_name IS NOT NULL").select(F.lit("filings"), "company_name", F.lit(None).cast("string")).distinct()))
    companies = companies.withColumn("_key", name_key("company_name")).withColumn("_place", normalize_id("country"))
    named = (securities.select(name_key("company_name").alias("_key"), normalize_id("country_of_headquarters").alias("_place"),
                               normalize_id("isin").alias("isin")).where("_key != '' AND isin != ''"))
    columns = ["source", "company_name", "country"]
    found = (companies.where("source = 'filings'").join(named.select("_key", "isin").distinct(), "_key", "left").select(*columns, "isin")
             .union(companies.where("source = 'statements'").join(named.distinct(), ["_key", "_place"], "left").select(*columns, "isin")))
    linked = found.groupBy(*columns).agg(F.collect_set("isin").alias("_isins"))
    return linked.select(*columns, F.explode_outer("_isins").alias("isin"), F.size("_isins").cast("long").alias("isins"))


def statements_ownership_panel(panel: DataFrame, links: DataFrame, by_type: DataFrame) -> DataFrame:
    """Statements of each company, year and currency beside the year-end ownership of each linked ISIN.

    Columns: company_name, country, country_iso_code, year, currency, isin, isins, statements (variable to
    value), total_shares, shares_by_type. Investor types that differ only in case or outer spaces are one.
    """
    keys = financials.PANEL_KEYS
    statements = panel.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("variable", "value"))).alias("statements"))
    kind = normalize_id(F.coalesce("investor_type", F.lit("")))
    totals = by_type.groupBy(F.year("asof_date").cast("string").alias("year"), normalize_id("isin").alias("isin"), kind.alias("kind")).agg(
        F.sum("shares_total").alias("total"))
    owned = totals.groupBy("year", "isin").agg(
        F.sum("total").alias("total_shares"), F.map_from_entries(F.collect_list(F.struct("kind", "total"))).alias("shares_by_type"))
    companies = links.where("source = 'statements'").select("company_name", "country", "isin", "isins")
    return (statements.join(companies, ["company_name", "country"], "left").join(owned, ["year", "isin"], "left")
            .select(*keys, "isin", F.coalesce("isins", F.lit(0).cast("long")).alias("isins"), "statements", "total_shares", "shares_by_type"))


def ownership_around_filings(dated: DataFrame, links: DataFrame, canonical: DataFrame, days: int = 365) -> DataFrame:
    """Total shares held in a company on the last day before each filing, and on average in the ``days`` after.

    One row per filing and linked ISIN. Columns: source_file, source_row, company_name, form_type,
    filing_date, isin, before_date, before_shares, days_after (distinct report days), mean_shares_after.
    """
    companies = links.where("source = 'filings' AND isin IS NOT NULL").select("company_name", "isin")
    events = materialize(dated.join(companies, "company_name"))
    totals = materialize(holdings.daily_totals(canonical).join(companies.select("isin").distinct(), "isin", "left_semi"))
    before = (latest_before(events, totals.withColumnRenamed("day", "filing_date"), ["isin"], "filing_date", "before_date")
              .join(totals.select("isin", F.col("day").alias("before_date"), F.col("shares_total").alias("before_shares")),
                    ["isin", "before_date"], "left"))
    years = events.select("isin", "filing_date", F.date_add("filing_date", 1).alias("_from"), F.date_add("filing_date", days).alias("_to")).distinct()
    after = events_within(totals, years, ["isin"], "day", "_from", "_to").groupBy("isin", "filing_date").agg(
        F.count(F.lit(1)).alias("days_after"), F.avg("shares_total").alias("mean_shares_after"))
    return (events.join(before, ["isin", "filing_date"], "left").join(after, ["isin", "filing_date"], "left")
            .select("source_file", "source_row", "company_name", "form_type", "filing_date", "isin", "before_date", "before_shares",
                    F.coalesce("days_after", F.lit(0).cast("long")).alias("days_after"), "mean_shares_after"))


# Jobs over a data folder -------------------------------------------------------------------

def _links(spark: SparkSession, data_dir: str, panel: DataFrame) -> DataFrame:
    consolidated = filings.consolidate_filings(filings._cells(spark, data_dir))
    return materialize(company_isin_links(panel, consolidated, year_panel.panel_securities(year_panel._cells(spark, data_dir))))


def run_company_isin_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return _links(spark, data_dir, financials.financial_panel(financials._cells(spark, data_dir)))


def run_statements_ownership_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    panel = materialize(financials.financial_panel(financials._cells(spark, data_dir)))
    snapshots = holdings.holdings_snapshots(holdings.history_of(spark, data_dir), universe_of(spark, data_dir))
    return statements_ownership_panel(panel, _links(spark, data_dir, panel), holdings.holdings_by_type(snapshots))


def run_ownership_around_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    panel = financials.financial_panel(financials._cells(spark, data_dir))
    return ownership_around_filings(filings.dated_filings(filings._cells(spark, data_dir)), _links(spark, data_dir, panel),
                                    holdings.canonical_of(spark, data_dir))
