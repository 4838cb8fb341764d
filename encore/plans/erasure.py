"""Erase users from every stored table that holds them, with a receipt.

A request first stores its user ids, so it can be finished after a stop even if the ids were
taken from data that is already gone. Then, table by table, it stores how many rows each user
has there, publishes the table without them, and deletes the copy that still held them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import usage
from ..session import scratch_path
from ..sources import raw_json, staged
from ..sources.warehouse import Warehouse
from .jobs import JobStopped

REQUESTS, RECEIPTS = "erasure_requests", "erasure_receipts"
RECEIPT_SCHEMA = "user_id int, table_name string, rows_removed bigint"
#: Tables that hold users, with the column of their id; log lines hold it inside their text.
USER_COLUMNS = {"event_lines": None, "staged_events": "userId", "prior_songplays": "user_id", "prior_users": "user_id"}


def with_user(rows: DataFrame, column: str | None) -> DataFrame:
    """The rows with their user id as ``_user``. Lines that can't be loaded name no user."""
    if column:
        return rows.withColumn("_user", F.col(column))
    return raw_json.parse_event_lines(rows, keep=["line"]).select(*rows.columns, F.col("userId").alias("_user"))


def _spread(user: Column, columns: list[str]) -> Column:
    """A join key that deals rows without a user over many values no id can have."""
    return F.coalesce(user.cast("bigint"), F.lit(1 << 40) + F.pmod(F.xxhash64(*columns), F.lit(1 << 20)))


def erase_users(wh: Warehouse, ids: DataFrame, stop_after: str | None = None) -> DataFrame:
    """Remove all rows of the users in ``ids`` (column user_id) from the stored tables.

    Returns one row per user and table that held rows of theirs. An earlier request that
    stopped part way is finished first. All other rows stay as they were, repeats included.
    ``stop_after`` ends the work after a table's new version is published, as a failure would."""
    for request in wh.finished_tags(REQUESTS)[-1:]:
        _finish(wh, request, stop_after)
    request = f"erase-{uuid.uuid4().hex[:12]}"
    wh.append(REQUESTS, ids.select(F.col("user_id").cast("int")).where("user_id IS NOT NULL").distinct(), request)
    _finish(wh, request, stop_after)
    return receipt(wh, request)


def receipt(wh: Warehouse, request: str) -> DataFrame:
    """What a request removed: rows by user and table."""
    paths = [path for _, _, tag, path in wh.live_batches(RECEIPTS) if tag.startswith(f"{request}.")]
    return wh.spark.read.schema(RECEIPT_SCHEMA).parquet(*paths)


def _finish(wh: Warehouse, request: str, stop_after: str | None) -> None:
    batch = next(path for _, _, tag, path in wh.live_batches(REQUESTS) if tag == request)
    ids = wh.spark.read.schema("user_id int").parquet(batch).select(F.col("user_id").cast("bigint").alias("_key"))
    for table, column in USER_COLUMNS.items():
        if not wh.has_batch(table, request):
            rows = with_user(wh.read(table, staged.INPUT_SCHEMAS[table]), column)
            if not wh.has_batch(RECEIPTS, f"{request}.{table}"):
                held = rows.where("_user IS NOT NULL").groupBy(F.col("_user").alias("user_id")).agg(F.count(F.lit(1)).alias("rows_removed"))
                found = held.join(ids, F.col("user_id") == F.col("_key"), "left_semi")
                wh.append(RECEIPTS, found.select("user_id", F.lit(table).alias("table_name"), "rows_removed"), f"{request}.{table}")
            names = [c for c in rows.columns if c != "_user"]
            kept = rows.withColumn("_key", _spread(F.col("_user"), names)).join(ids, "_key", "left_anti")
            wh.replace(table, kept.select(*names), request)
            if table == stop_after:
                raise JobStopped(f"{request} stopped after {table}")
        wh.remove_superseded(table)


def erase_churned_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase everyone who cancelled from the raw log, staging, the play fact and the users."""
    wh = Warehouse(spark, scratch_path(spark, "warehouse"))
    for table in USER_COLUMNS:
        wh.append(table, staged.read_input(spark, data_dir, table))
    return erase_users(wh, usage.churned_users(wh.read("staged_events", staged.INPUT_SCHEMAS["staged_events"])))
