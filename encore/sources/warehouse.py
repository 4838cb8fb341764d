"""The Parquet warehouse: one folder per table, written in atomically published batches.

Layout: ``<root>/<table>/<batch>/part-*.parquet``. Spark writes a batch into a folder of its
own; when the write job has committed, one empty file
``<root>/<table>/_commits/<seq>-<kind>-<batch>-<tag>`` publishes it. Nothing is renamed, so
this also holds on object stores: a reader never sees half a batch, and a job that dies part
way leaves only a folder that no commit file names.

* ``append`` publishes an ``append`` batch; the table is the union of its batches.
* ``replace`` publishes a ``replace`` batch; batches older than the newest replace no
  longer belong to the table. That makes overwrite and reset atomic without deleting
  anything the job did not create in the same run.
* ``replace_day`` publishes a ``day`` batch holding one UTC day's rows of a table with a
  day column; older batches' rows of that day no longer belong to the table. One day
  is replaced atomically without rewriting the other days.
* ``remove_superseded`` deletes batches that no longer belong to the table, but only those
  that this process wrote; the paths of others are listed by ``superseded``.
* A batch may carry a tag (for instance ``<run id>.<step>``); ``has_batch`` lets a
  restarted job see which steps already committed.

Any Hadoop-compatible path works; listing and committing go through the Hadoop FileSystem
of the session.
"""

from __future__ import annotations

import re
import uuid
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..functions import calendar as cal

_COMMIT = re.compile(r"^(\d{8})-(append|replace|day)-([0-9a-f]{32})-(.+)$")


class Warehouse:
    """Tables of the star schema and staging area under one root folder."""

    #: Batch folders written by this process.
    _written: set[str] = set()

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        root_path = self._Path(self.root)
        self._fs = root_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    # -- layout -------------------------------------------------------------------------
    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _batches(self, name: str) -> list[tuple[int, str, str, str]]:
        """Published batches of a table as (seq, kind, tag, path), oldest first."""
        d = self._Path(f"{self.table_dir(name)}/_commits")
        if not self._fs.exists(d):
            return []
        found = [_COMMIT.match(st.getPath().getName()) for st in self._fs.listStatus(d)]
        return sorted((int(m[1]), m[2], m[4], f"{self.table_dir(name)}/{m[3]}") for m in found if m)

    def live_batches(self, name: str) -> list[tuple[int, str, str, str]]:
        batches = self._batches(name)
        last_replace = max((i for i, b in enumerate(batches) if b[1] == "replace"), default=0)
        return batches[last_replace:]

    def finished_tags(self, name: str) -> list[str]:
        """Tags of all batches published since the table was last reset, oldest first.

        They outlive their batches: a step stays finished when compaction merges its rows with
        others or a clean-up deletes the folder."""
        tags = [b[2] for b in self._batches(name)]
        return tags[max((i for i, tag in enumerate(tags) if tag == "reset"), default=-1) + 1:]

    def has_batch(self, name: str, tag: str) -> bool:
        """Whether the step that writes the batch with this tag has finished."""
        return tag in self.finished_tags(name)

    # -- reads --------------------------------------------------------------------------
    def read(self, name: str, schema=None) -> DataFrame:
        spec = schemas.BY_NAME.get(name)
        schema = schema or (spec.schema if spec else None)
        batches = self.live_batches(name)
        if not batches:
            if schema is None:
                raise FileNotFoundError(f"table {name} has no data and no declared schema")
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        if not any(b[1] == "day" for b in batches):
            return reader.parquet(*[b[3] for b in batches])
        # Each batch loses the days that a later day batch replaced.
        parts, replaced = [], set()
        for seq, kind, tag, path in reversed(batches):
            part = reader.parquet(path)
            if replaced:
                part = part.where(~cal.utc_date(spec.day_of).isin(sorted(replaced)))
            parts.append(part)
            if kind == "day":
                replaced.add(date.fromisoformat(tag.split(".", 1)[0]))
        return reduce(DataFrame.unionByName, reversed(parts))

    def added(self, name: str, tag: str, schema=None) -> DataFrame:
        """The rows of the batch with this tag; all rows once compaction has merged it with others."""
        paths = [path for _, _, t, path in self.live_batches(name) if t == tag]
        return self.spark.read.schema(schema or schemas.BY_NAME[name].schema).parquet(*paths) if paths else self.read(name, schema)

    def count(self, name: str) -> int:
        return self.read(name).count()

    # -- writes -------------------------------------------------------------------------
    def _publish(self, name: str, df: DataFrame, kind: str, tag: str | None) -> str:
        tag = tag or uuid.uuid4().hex[:12]
        if "/" in tag:
            raise ValueError("batch tags may not contain '/'")
        table = self.table_dir(name)
        batch = uuid.uuid4().hex
        df.write.mode("errorifexists").parquet(f"{table}/{batch}")
        batches = self._batches(name)
        seq = (batches[-1][0] + 1) if batches else 1
        commit = f"{table}/_commits/{seq:08d}-{kind}-{batch}-{tag}"
        self._fs.create(self._Path(commit), False).close()
        self._written.add(f"{table}/{batch}")
        return f"{table}/{batch}"

    def append(self, name: str, df: DataFrame, tag: str | None = None) -> str:
        """Append rows as one atomically published batch."""
        return self._publish(name, self._conform(name, df), "append", tag)

    def replace(self, name: str, df: DataFrame, tag: str | None = None) -> str:
        """Replace the whole table atomically with these rows."""
        return self._publish(name, self._conform(name, df), "replace", tag)

    def replace_day(self, name: str, df: DataFrame, day: date, tag: str | None = None) -> str:
        """Replace one UTC day of a table atomically with these rows; a row outside that
        day fails the write."""
        spec = schemas.BY_NAME[name]
        if not spec.day_of:
            raise ValueError(f"{name} has no day column")
        on_day = cal.utc_date(spec.day_of) == F.lit(day)
        guarded = df.withColumn(spec.day_of, F.when(on_day, F.col(spec.day_of)).otherwise(
            F.raise_error(F.lit(f"row outside {day} in a day replacement")).cast("bigint")))
        label = f"{day.isoformat()}.{tag or uuid.uuid4().hex[:12]}"
        return self._publish(name, self._conform(name, guarded), "day", label)

    def compact(self, name: str, files: int | None = None) -> str | None:
        """Rewrite a table's live rows as one replace batch (optionally into ``files``
        files), so reads after many appends or day swaps scan few folders. A table with
        fewer than two live batches is left alone. Superseded batches stay on storage until
        they are removed."""
        if len(self.live_batches(name)) < 2:
            return None
        rows = self.read(name)
        if files:
            rows = rows.repartition(files)
        return self.replace(name, rows, tag="compact")

    def superseded(self, name: str) -> list[str]:
        """Paths of stored batches that no longer belong to the table."""
        live = {b[3] for b in self.live_batches(name)}
        return [b[3] for b in self._batches(name) if b[3] not in live and self._fs.exists(self._Path(b[3]))]

    def remove_superseded(self, name: str) -> list[str]:
        """Delete the superseded batches that this process wrote; returns their paths. Their
        commit files stay, so their steps still count as finished."""
        gone = [path for path in self.superseded(name) if path in self._written]
        for path in gone:
            self._fs.delete(self._Path(path), True)
        return gone

    def batch_report(self, name: str, time_col: str) -> DataFrame:
        """One row per stored batch in order of writing: batch (from 1), live, row_count and
        the first and last value of ``time_col``."""
        live = {b[3] for b in self.live_batches(name)}
        stored = live | set(self.superseded(name))
        batches = [(i, path in live, path.rsplit("/", 1)[1]) for i, (*_, path) in enumerate(self._batches(name), 1) if path in stored]
        listed = self.spark.createDataFrame(batches, "batch int, live boolean, folder string")
        if not batches:
            return listed.select("batch", "live", F.lit(0).cast("bigint").alias("row_count"),
                                 *[F.lit(None).cast("bigint").alias(f"{x}_{time_col}") for x in ("first", "last")])
        rows = self.spark.read.schema(schemas.BY_NAME[name].schema).parquet(*[f"{self.table_dir(name)}/{b[2]}" for b in batches])
        folder = F.element_at(F.split("_metadata.file_path", "/"), -2)
        sizes = rows.groupBy(folder.alias("folder")).agg(
            F.count(F.lit(1)).alias("row_count"), F.min(time_col).alias(f"first_{time_col}"), F.max(time_col).alias(f"last_{time_col}"))
        return listed.join(sizes, "folder", "left").select(
            "batch", "live", F.coalesce("row_count", F.lit(0).cast("bigint")).alias("row_count"), f"first_{time_col}", f"last_{time_col}")

    def create(self, names=None) -> None:
        """Create tables that do not exist yet, empty (registered ones by default)."""
        for name in names or [t.name for t in schemas.ALL_TABLES]:
            if not self._batches(name):
                self.replace(name, self.spark.createDataFrame([], schemas.BY_NAME[name].schema), tag="create")

    def reset(self, names=None) -> None:
        """Empty tables (all registered ones by default) by publishing empty replace batches."""
        for name in names or [t.name for t in schemas.ALL_TABLES]:
            spec = schemas.BY_NAME[name]
            self.replace(name, self.spark.createDataFrame([], spec.schema), tag="reset")

    def _conform(self, name: str, df: DataFrame) -> DataFrame:
        spec = schemas.BY_NAME.get(name)
        if spec is None:
            return df
        missing = [c for c in spec.names if c not in df.columns]
        if missing:
            raise ValueError(f"{name}: missing columns {missing}")
        return df.select(*[df[c].cast(t).alias(c) for c, t in spec.columns])
