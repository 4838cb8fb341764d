"""Recovery of quarantined log lines: what damaged lines still hold is added to staging.

The rescued events are first stored in a table of their own, with file and line. From there
each batch goes to staging under the same tag, and the quarantine is left with the lines that
gave no event. A run that stops anywhere is finished by the next one, and a run without new
damage adds no rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from .. import schemas
from ..session import scratch_path
from ..sources import raw_json, staged
from ..sources.warehouse import Warehouse
from .loading import EVENT_QUARANTINE, load_event_log

RESCUED = "rescued_events"
LINE_KEY = ["log_file", "line_no"]
RESCUED_SCHEMA = T.StructType([
    T.StructField("log_file", T.StringType()), T.StructField("line_no", T.IntegerType()),
    T.StructField("object_no", T.IntegerType()), *schemas.STAGING_EVENTS.schema.fields])
QUARANTINE_SCHEMA = "log_file string, line_no int, reason string, column_name string"


def recover_lines(wh: Warehouse, lines: DataFrame) -> DataFrame:
    """Rescue the events of quarantined lines and add them to staging.

    ``lines`` is the raw log, which the quarantine only refers to. A line stored in several
    copies is rescued once. Returns all events rescued so far (log_file, line_no, object_no and
    the staging columns)."""
    rescued = lambda: wh.read(RESCUED, RESCUED_SCHEMA)
    quarantine = wh.read(EVENT_QUARANTINE, QUARANTINE_SCHEMA)
    waiting = quarantine.select(*LINE_KEY).join(rescued().select(*LINE_KEY), LINE_KEY, "left_anti")
    damaged = lines.select(*LINE_KEY, "line").join(waiting, LINE_KEY, "left_semi").dropDuplicates(LINE_KEY)
    wh.append(RESCUED, raw_json.rescue_events(damaged), f"rescue-{uuid.uuid4().hex[:12]}")
    staging = schemas.STAGING_EVENTS.name
    done = set(wh.finished_tags(staging))
    for tag in wh.finished_tags(RESCUED):
        if tag not in done:
            wh.append(staging, wh.added(RESCUED, tag, RESCUED_SCHEMA), tag)
    wh.replace(EVENT_QUARANTINE, quarantine.join(rescued().select(*LINE_KEY), LINE_KEY, "left_anti")
               .select(*quarantine.columns))
    return rescued()


def recover_quarantined_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The events rescued from the lines that loading the log put into quarantine."""
    wh = Warehouse(spark, scratch_path(spark, "warehouse"))
    lines = staged.event_lines(spark, data_dir)
    load_event_log(wh, lines)
    return recover_lines(wh, lines)
