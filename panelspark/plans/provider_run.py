"""Year-end holdings pulled from a data provider and turned into snapshots and their files.

Each batch of universe ISINs is requested for every year end. Years for which no batch got any row
are requested again with the rows of all their quarters. The replies are the only holdings used.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.functions.dates import year_end
from panelspark.plans.exports import snapshot_export_files
from panelspark.plans.holdings import (FIRST_YEAR, LAST_YEAR, history_from_reply, holdings_by_type, holdings_snapshots,
                                       snapshot_inputs, snapshot_year_status)
from panelspark.plans.universe import batch_universe_requests
from panelspark.session import materialize, store_columns
from panelspark.sources.lookup import lookup_in_rounds

# A request is one batch of ISINs and one range of periods, which ends at the year end.
REQUEST_KEYS = ["batch", "from_date", "asof_date"]


class ProviderRun(NamedTuple):
    """Snapshots, the status of each year, the report of each request, and the files written."""

    snapshots: DataFrame
    years: DataFrame
    requests: DataFrame
    files: DataFrame


def year_end_requests(universe: DataFrame, lo: int = FIRST_YEAR, hi: int = LAST_YEAR) -> DataFrame:
    """One request for each batch of the universe and year end: batch, from_date, asof_date, isins."""
    years = F.explode(F.sequence(F.lit(lo), F.lit(hi)))
    return (batch_universe_requests(universe).select("batch", "isins", years.alias("_year"))
            .select("batch", year_end(F.col("_year")).alias("from_date"), year_end(F.col("_year")).alias("asof_date"), "isins"))


def provider_snapshot_run(universe: DataFrame, provider: Callable[[DataFrame], DataFrame], out_dir: str,
                          lo: int = FIRST_YEAR, hi: int = LAST_YEAR, tries: int = 3, pause: float = 1.0,
                          sleep: Callable[[float], None] = time.sleep) -> ProviderRun:
    """Request all year ends from ``provider`` and write the snapshots of the good years to ``out_dir``.

    ``provider`` answers tables of requests as ``lookup_in_rounds`` describes, with the holdings of
    a request's ISINs from ``from_date`` to ``asof_date``. A year without usable rows has its error
    in ``years`` and doesn't stop the others.
    """
    requests = materialize(year_end_requests(universe, lo, hi))
    direct, report = lookup_in_rounds(requests, provider, REQUEST_KEYS, tries, pause, sleep)
    # At most one row for each calendar year.
    answered = report.where("status = 'ok'").select("asof_date").distinct()
    again = (requests.join(F.broadcast(answered), "asof_date", "left_anti")
             .withColumn("from_date", F.trunc("asof_date", "year")).select(requests.columns))
    quarters, more = lookup_in_rounds(again, provider, REQUEST_KEYS, tries, pause, sleep)
    # The start of its range tells a year-end row from one of a whole year.
    history = history_from_reply(direct.unionByName(quarters), "from_date")
    typed = snapshot_inputs(history, universe, lo, hi)
    snapshots = store_columns(holdings_snapshots(history, universe, lo, hi, typed=typed))
    years = snapshot_year_status(history, universe, lo, hi, snapshots=snapshots, typed=typed)
    files = snapshot_export_files(snapshots, holdings_by_type(snapshots), out_dir)
    return ProviderRun(snapshots, years, report.unionByName(more), files)
