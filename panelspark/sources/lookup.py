"""Batched lookups against a data provider, with retries.

``lookup_in_rounds`` is for a provider that answers a whole table of requests at once, such as a
shared replica of its data: every round sends only the requests that still lack a usable reply.

``batched_lookup`` is for a remote provider that is called request by request, on executors.
Each request row (a batch of keys plus parameters) is sent by ``mapInPandas`` from the task
that holds it, so the number of partitions caps concurrent requests. ``fetch`` is called with
the batch's keys and parameters and returns ``(rows, error)``; a reply with an error, an empty
reply or an exception is retried up to ``tries`` times, pausing ``pause * attempt`` seconds
after each failure. A reply with an error is discarded even if it has rows. Every request
yields its status; an exhausted request yields one status row and no data.

``fetch`` must be idempotent: a lost executor re-sends its requests.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelspark.session import materialize, ship_package, store_columns

STATUS_FIELDS = [T.StructField("attempts", T.IntegerType()),
                 T.StructField("status", T.StringType()),
                 T.StructField("last_error", T.StringType())]


def call_with_retries(fetch: Callable, keys: list, params: dict, tries: int = 3,
                      pause: float = 1.0, sleep: Callable[[float], None] = time.sleep):
    """(reply, attempts, status, last_error); status is 'ok' or 'exhausted'."""
    last_error = None
    for attempt in range(1, tries + 1):
        try:
            reply, error = fetch(keys, params)
        except Exception as exc:
            reply, error = None, f"{type(exc).__name__}: {exc}"
        if error is None and reply is not None and len(reply) > 0:
            return reply, attempt, "ok", None
        last_error = error or "empty reply"
        sleep(pause * attempt)
    return None, tries, "exhausted", last_error


def batched_lookup(requests: DataFrame, fetch: Callable, reply_schema: T.StructType,
                   keys_col: str = "isins", param_cols: tuple[str, ...] = (), tries: int = 3,
                   pause: float = 1.0) -> DataFrame:
    """Send every request row and return reply rows tagged with the request and its status.

    Output: the request's columns other than ``keys_col``, ``attempts``, ``status``,
    ``last_error``, then the ``reply_schema`` fields (null on the status row of a failed
    request).
    """
    ship_package(requests.sparkSession)
    request_fields = [f for f in requests.schema.fields if f.name != keys_col]
    out_schema = T.StructType(request_fields + STATUS_FIELDS + list(reply_schema.fields))
    request_names = [f.name for f in request_fields]
    reply_names = [f.name for f in reply_schema.fields]

    def send(batches):
        for pdf in batches:
            parts = []
            for rec in pdf.to_dict("records"):
                params = {c: rec[c] for c in param_cols}
                reply, attempts, status, err = call_with_retries(
                    fetch, list(rec[keys_col]), params, tries, pause)
                head = {c: rec[c] for c in request_names}
                head.update(attempts=attempts, status=status, last_error=err)
                if reply is None:
                    parts.append(pd.DataFrame([{**head, **{c: None for c in reply_names}}]))
                else:
                    body = reply.reindex(columns=reply_names)
                    for c, v in head.items():
                        body[c] = v
                    parts.append(body)
            cols = request_names + ["attempts", "status", "last_error"] + reply_names
            yield (pd.concat(parts, ignore_index=True)[cols] if parts
                   else pd.DataFrame(columns=cols))

    return requests.mapInPandas(send, out_schema)


def lookup_in_rounds(requests: DataFrame, provider: Callable[[DataFrame], DataFrame], keys: list[str],
                     tries: int = 3, pause: float = 1.0,
                     sleep: Callable[[float], None] = time.sleep) -> tuple[DataFrame, DataFrame]:
    """Replies to all ``requests``, and a report of each request's calls and outcome.

    ``provider`` gets the requests due, with their ``attempt`` from 1, and returns reply rows with
    the request's ``keys`` and an ``error``. A request whose reply has an error or no rows is sent
    again in the next round, up to ``tries`` times, after a pause that grows by ``pause`` seconds.
    Rows of a reply with an error are discarded.

    ``keys`` must identify a request and never be null. The report has the requests' columns,
    ``STATUS_FIELDS`` and ``rows``; its status is 'ok' or 'exhausted'.
    """
    replies, reports = [], []
    due = requests
    for attempt in range(1, tries + 1):
        # Stored, so that the outcome and the rows kept come from one and the same call.
        reply = store_columns(provider(due.withColumn("attempt", F.lit(attempt))))
        # Counted for each error first: a greatest text takes a sort of all rows, and these are far fewer.
        counts = materialize(reply.groupBy(*keys, "error").agg(F.count(F.lit(1)).alias("_n")))
        outcome = counts.groupBy(keys).agg(F.max("error").alias("_error"), F.sum("_n").alias("_rows"))
        good = F.col("_error").isNull() & F.col("_rows").isNotNull()
        sent = materialize(due.join(outcome, keys, "left").select(*requests.columns, "_error", "_rows", good.alias("_good")))
        rows = reply.where("error IS NULL").drop("error")
        # Rows are matched with the good requests only if some belong to others.
        if counts.where("error IS NULL").agg(F.sum("_n")).first() != sent.where("_good").agg(F.sum("_rows")).first():
            rows = rows.join(sent.where("_good").select(keys), keys, "left_semi")
        replies.append(rows)
        reports.append(sent.where(F.col("_good") | F.lit(attempt == tries)).select(
            *requests.columns, F.lit(attempt).alias("attempts"),
            F.when(F.col("_good"), "ok").otherwise("exhausted").alias("status"),
            F.when(~F.col("_good"), F.coalesce("_error", F.lit("empty reply"))).alias("last_error"),
            F.when(F.col("_good"), F.col("_rows")).otherwise(0).alias("rows")))
        due = sent.where(~F.col("_good")).select(requests.columns)
        if attempt == tries or due.isEmpty():
            break
        sleep(pause * attempt)
    return reduce(DataFrame.unionByName, replies), reduce(DataFrame.unionByName, reports)
