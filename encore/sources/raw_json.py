"""Typed loading of raw JSON: event log lines and song files, with quarantine.

Parsing stays in the JVM: each line (or file) is parsed once with ``try_parse_json``
into a VARIANT, and every staging column is read from it by path with
``try_variant_get``. Nothing is inferred; the declared schema decides every type.

Why the text becomes the first element of an array before parsing: the JSON parser stops
after the first complete value, so ``{..} {..}`` or ``{..}] x`` would silently load as one
object. The line's own hash follows as the second element, and whatever stands between the
object and the hash breaks that.

Conversion rules, per column type:

* text is kept exactly ("" stays ""); numbers or booleans in a text column keep their
  JSON spelling; a value longer than the column's UTF-8 byte limit is ``too_long``;
* integers, big integers, doubles and whole-number decimals accept JSON numbers and
  quoted numbers; "" and JSON null give NULL; anything else (text, fractions in an
  integer column, out-of-range values) is ``bad_value``. Decimals round half away from
  zero.

Where an object repeats a key, the last value counts.

A bad line (or any bad object of a song file) goes to quarantine with the first reason:
``malformed``, then ``bad_value``, then ``too_long``, and the first offending column in
schema order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas
from ..functions import calendar as cal

_WS_ONLY = r"^\p{IsWhite_Space}*$"
_NUMBER = r"^-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?$"
#: Everything up to the end of an object that another one follows after white space only.
#: Quoted text is skipped whole, so braces in it never count.
_NEXT_OBJECT = r'\G((?:[^"}]++|"(?:[^"\\]++|\\.)*+"|\}(?![ \t\r\n]*+\{))*+\})[ \t\r\n]*+(?=\{)'
_STARTS_OBJECT = r"^[ \t\r\n]*\{"
#: The same within a log line, where any Unicode white space may stand between the objects.
_NEXT_IN_LINE = (r'(?s)\G((?:[^"}]++|"(?:[^"\\]++|\\.)*+"|\}(?!\p{IsWhite_Space}*+\{))*+\})'
                 r'\p{IsWhite_Space}*+(?=\{)')


def fence(df: DataFrame) -> DataFrame:
    """Stop the optimizer from copying expensive expressions above this point into later
    filters.

    A filter on a computed column (such as the verdict) is normally pushed below the
    projections that compute it, with the expressions substituted in; for JSON parsing
    that would parse every line again inside the filter. A filter cannot be pushed below
    a generator, so re-emitting the row through ``inline`` of a one-row array keeps each
    expression computed once per row."""
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def _number(text, dtype: T.DataType):
    """A number in JSON spelling as ``dtype``, else NULL. Whole numbers may have an exponent."""
    value = text.try_cast(dtype)
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        exact = text.try_cast("decimal(38,6)")
        value = F.coalesce(value, F.when(text.rlike("[eE]") & (exact == F.floor(exact)), exact.try_cast(dtype)))
    finite = F.abs(value) < float("inf") if isinstance(dtype, T.DoubleType) else F.lit(True)
    return F.when(F.trim(text).rlike(_NUMBER) & finite, value)


def allow_repeated_keys(spark: SparkSession) -> None:
    """Let this session's VARIANT parser take objects that repeat a key."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def one_object(line: Column) -> Column:
    """The VARIANT of a line that is exactly one JSON object, else NULL."""
    end = F.xxhash64(line)
    wrapped = F.try_parse_json(F.concat(F.lit("["), line, F.lit(","), end.cast("string"), F.lit("]")))
    whole = line.rlike(_STARTS_OBJECT) & (F.try_variant_get(wrapped, "$[1]", "bigint") == end)
    return F.when(whole, F.variant_get(wrapped, "$[0]", "variant"))


def default_paths(spec: schemas.TableSpec) -> list[str]:
    """One top-level JSON path per column, in table order."""
    return [f"$.{c}" for c in spec.names]


def _typed_columns(df: DataFrame, obj: str, spec: schemas.TableSpec, paths: Sequence[str],
                   keep: Sequence[str]) -> DataFrame:
    """Typed staging columns of the JSON object in column ``obj``, plus ``_reason`` and
    ``_column`` naming its first failure (NULL for a good object).

    Built in flat projections (raw text, then typed value and flags, then the verdict)
    so each path is read and each value converted exactly once per row."""
    raw = df.select(*keep, *[F.try_variant_get(F.col(obj), p, "string").alias(f"_raw_{n}")
                             for n, p in zip(spec.names, paths)])
    typed, flags_bad, flags_long = [], [], []
    for name, dtype in spec.columns:
        r = F.col(f"_raw_{name}")
        if isinstance(dtype, T.StringType):
            typed.append(r.alias(name))
            flags_long.append(F.when(F.octet_length(r) > spec.text_limit(name), F.lit(name)))
        else:
            text = F.nullif(r, F.lit(""))
            value = _number(text, dtype)
            typed.append(value.alias(name))
            flags_bad.append(F.when(text.isNotNull() & value.isNull(), F.lit(name)))
    checked = raw.select(*keep, *typed,
                         F.coalesce(*flags_bad, F.lit(None).cast("string")).alias("_bad"),
                         F.coalesce(*flags_long, F.lit(None).cast("string")).alias("_long"))
    verdict = (F.when(F.col("_bad").isNotNull(), F.lit("bad_value"))
               .when(F.col("_long").isNotNull(), F.lit("too_long")))
    return checked.select(*keep, *spec.names, verdict.alias("_reason"),
                          F.coalesce("_bad", "_long").alias("_column"))


def _check_paths(spec: schemas.TableSpec, paths: Sequence[str] | None) -> list[str]:
    paths = list(paths) if paths is not None else default_paths(spec)
    if len(paths) != len(spec.columns):
        raise ValueError(f"{spec.name}: expected {len(spec.columns)} JSON paths, got {len(paths)}")
    for p in paths:
        if not isinstance(p, str) or not p.startswith("$"):
            raise ValueError(f"not a JSON path: {p!r}")
    return paths


def parse_event_lines(lines: DataFrame, paths: Sequence[str] | None = None,
                      keep: Sequence[str] = ()) -> DataFrame:
    """Check and convert every log line.

    Input columns: log_file, line_no, file_time, line. Output: those minus ``line``, plus
    ``blank`` (line empty or white space only), ``reason`` and ``column_name`` (NULL for a
    good line), and the 18 typed staging columns (NULL for blank and bad lines).
    ``paths`` maps the nth JSON path to the nth column; a list of the wrong length is
    rejected before any data is read. ``keep`` names input columns to carry through.
    """
    spec = schemas.STAGING_EVENTS
    keep = list(keep)
    paths = _check_paths(spec, paths)
    line = F.col("line")
    blank = line.rlike(_WS_ONLY)
    allow_repeated_keys(lines.sparkSession)
    parsed = lines.select("log_file", "line_no", "file_time", *keep, blank.alias("blank"), one_object(line).alias("_obj"))
    carried = ["log_file", "line_no", "file_time", *keep, "blank", "_obj"]
    typed = fence(_typed_columns(fence(parsed), "_obj", spec, paths, carried))
    malformed = ~F.col("blank") & F.col("_obj").isNull()
    reason = F.when(malformed, F.lit("malformed")).when(F.col("_obj").isNotNull(), F.col("_reason"))
    good = F.col("_obj").isNotNull() & F.col("_reason").isNull()
    return typed.select(
        "log_file", "line_no", "file_time", *keep, "blank", reason.alias("reason"),
        F.when(F.col("_obj").isNotNull(), F.col("_column")).alias("column_name"),
        *[F.when(good, F.col(c)).alias(c) for c in spec.names])


def good_events(parsed: DataFrame, with_source: bool = False) -> DataFrame:
    """Rows of good lines: the 18 staging columns, optionally led by log_file and line_no."""
    cols = (["log_file", "line_no"] if with_source else []) + schemas.STAGING_EVENTS.names
    return parsed.where(~F.col("blank") & F.col("reason").isNull()).select(*cols)


def event_quarantine(parsed: DataFrame) -> DataFrame:
    """One row per bad (non-blank) line: log_file, line_no, reason, column_name."""
    return parsed.where(F.col("reason").isNotNull()).select("log_file", "line_no", "reason", "column_name")


def load_events(lines: DataFrame, paths: Sequence[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """(staging rows, quarantine rows) of a log. Blank lines are skipped; repeats stay."""
    parsed = parse_event_lines(lines, paths)
    return good_events(parsed), event_quarantine(parsed)


def _fitted(text: Column, limit: int) -> Column:
    """The longest beginning of a text that fits into ``limit`` UTF-8 bytes, in whole code points."""
    data = text.cast("binary")
    # A code point has four bytes at most, all but its first between 80 and BF.
    starts_at = lambda at: ~F.hex(F.substring(data, at + 1, 1)).between("80", "BF")
    cut = F.coalesce(*[F.when(starts_at(n), F.substring(data, 1, n)) for n in range(limit, max(limit - 4, -1), -1)])
    return F.when(F.octet_length(text) > limit, cut.cast("string")).otherwise(text)


def rescue_events(lines: DataFrame) -> DataFrame:
    """The events that damaged log lines still hold: log_file, line_no, object_no and the 18
    staging columns.

    A line is read from its start. Each complete JSON object is an event, numbered from 1, as
    long as only white space stands before it; at the first other text the rest of the line
    is lost. Values that don't convert become NULL, and texts over their byte limit are cut to
    the longest beginning that fits. NULL, blank and hopeless lines give no row."""
    spec = schemas.STAGING_EVENTS
    allow_repeated_keys(lines.sparkSession)
    line = F.regexp_replace("line", r"^\p{IsWhite_Space}+", "")
    matched = lambda group: F.regexp_extract_all("_line", F.lit(_NEXT_IN_LINE), F.lit(group))
    used = F.aggregate(matched(0), F.lit(0), lambda n, part: n + F.char_length(part))
    parts = F.concat(matched(1), F.array(F.expr("substring(_line, _used + 1)")))
    broken = F.array_position(F.transform("_parts", lambda part: one_object(part).isNotNull()), F.lit(False)).cast("int")
    cut = (lines.select("log_file", "line_no", line.alias("_line")).where(F.startswith("_line", F.lit("{")))
           .withColumn("_used", used).select("log_file", "line_no", parts.alias("_parts"))
           .withColumn("_broken", broken))
    # The first part that is more than an object may still begin with one.
    readable = F.when(F.col("_broken") > 0, F.slice("_parts", 1, F.col("_broken"))).otherwise(F.col("_parts"))
    objects = (cut.select("log_file", "line_no", F.posexplode(readable).alias("_at", "_part"))
               .select("log_file", "line_no", (F.col("_at") + 1).alias("object_no"), F.try_parse_json("_part").alias("_obj")))
    keep = ["log_file", "line_no", "object_no"]
    typed = _typed_columns(fence(objects).where(F.col("_obj").isNotNull()), "_obj", spec, default_paths(spec), keep)
    return typed.select(*keep, *[_fitted(F.col(n), spec.text_limit(n)).alias(n) if spec.text_limit(n) else n for n in spec.names])


def parse_song_docs(docs: DataFrame) -> DataFrame:
    """Check and convert every song file.

    Input columns: song_file, doc. A file is good if its text is one or more complete
    JSON objects separated only by white space. Output: one row per file with ``reason``,
    ``column_name`` and ``rows``, an array of typed staging structs (empty for a bad file).
    """
    spec = schemas.STAGING_SONGS
    paths = default_paths(spec)
    allow_repeated_keys(docs.sparkSession)
    doc = F.col("doc")
    # A comma goes between objects that only white space separates, and one element follows
    # the last, so there must be one element more than there are objects.
    several = F.try_parse_json(F.concat(F.lit("["), F.regexp_replace(doc, _NEXT_OBJECT, "$1,"), F.lit(",0]")))
    elements = F.try_variant_get(several, "$", "array<variant>")
    whole = doc.rlike(_STARTS_OBJECT) & (F.size(elements) == F.regexp_count(doc, F.lit(_NEXT_OBJECT)) + 2)
    arr = F.when(whole, F.slice(elements, 1, F.size(elements) - 1))
    objects_only = F.forall(F.col("_arr"), lambda e: F.startswith(F.schema_of_variant(e), F.lit("OBJECT")))
    staged = fence(docs.select("song_file", arr.alias("_arr")))
    staged = staged.select("song_file", F.when(F.col("_arr").isNotNull() & objects_only, F.col("_arr")).alias("_arr"))
    # Per object: raw text of every column, then typed values and failure flags, each
    # step a flat transform so a path is read and a value converted once.
    raw = staged.select("song_file", F.transform("_arr", lambda e: F.struct(*[
        F.try_variant_get(e, p, "string").alias(n) for n, p in zip(spec.names, paths)])).alias("_raw"))

    def typed_struct(r):
        values, bad, long_ = [], [], []
        for name, dtype in spec.columns:
            if isinstance(dtype, T.StringType):
                values.append(r[name].alias(name))
                long_.append(F.when(F.octet_length(r[name]) > spec.text_limit(name), F.lit(name)))
            else:
                text = F.nullif(r[name], F.lit(""))
                value = _number(text, dtype)
                values.append(value.alias(name))
                bad.append(F.when(text.isNotNull() & value.isNull(), F.lit(name)))
        return F.struct(F.struct(*values).alias("row"),
                        F.coalesce(*bad, F.lit(None).cast("string")).alias("bad"),
                        F.coalesce(*long_, F.lit(None).cast("string")).alias("long"))

    typed = raw.select("song_file", F.transform("_raw", typed_struct).alias("_objs"))
    checked = typed.select(
        "song_file", "_objs",
        F.get(F.filter("_objs", lambda o: o["bad"].isNotNull() | o["long"].isNotNull()), 0).alias("_first"))
    reason = (F.when(F.col("_objs").isNull(), F.lit("malformed"))
              .when(F.col("_first.bad").isNotNull(), F.lit("bad_value"))
              .when(F.col("_first.long").isNotNull(), F.lit("too_long")))
    return fence(checked).select(
        "song_file", reason.alias("reason"), F.coalesce("_first.bad", "_first.long").alias("column_name"),
        F.when(F.col("_objs").isNotNull() & F.col("_first").isNull(),
               F.transform("_objs", lambda o: o["row"])).alias("rows"))


def good_songs(parsed: DataFrame) -> DataFrame:
    """The staging songs rows of good files, one per object."""
    return parsed.where(F.col("reason").isNull()).select(F.explode("rows").alias("r")).select("r.*")


def song_quarantine(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select("song_file", "reason", "column_name")


def load_songs(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(staging rows, quarantine rows) of a set of song files."""
    parsed = parse_song_docs(docs)
    return good_songs(parsed), song_quarantine(parsed)


# -- reading raw files ----------------------------------------------------------------------

def read_log_files(spark: SparkSession, location: str) -> DataFrame:
    """Every JSON Lines file under ``location`` (nested folders included) as one row per
    line: log_file, line_no (1-based), file_time (the file's modification time, UTC), line.

    Files are read as splittable text, so a large file is spread over many tasks. A
    line's number is its position inside its split plus the lines of the file's earlier
    splits: each task numbers its rows, and a small table with one row per (file, split)
    gives every split its offset."""
    rows = (spark.read.option("recursiveFileLookup", "true").text(location)
            .select(F.col("_metadata.file_path").alias("log_file"),
                    F.xxhash64(F.col("_metadata.file_path")).alias("_fid"),
                    F.col("_metadata.file_block_start").alias("_block"),
                    cal.ntz_of_instant(F.col("_metadata.file_modification_time")).alias("file_time"),
                    F.col("value").alias("line"),
                    F.spark_partition_id().alias("_pid"),
                    F.monotonically_increasing_id().alias("_row")))
    splits = (rows.groupBy("_fid", "_block", "_pid")
              .agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n")))
    before = Window.partitionBy("_fid").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("_fid", "_block", "_pid", "_first",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    # One row of five numbers per file split (about 40 bytes): 100 TB in 128 MB splits is
    # under a million rows, small enough to ship to every task, so the lines never move.
    numbered = rows.join(F.broadcast(offsets), ["_fid", "_block", "_pid"])
    return numbered.select(
        "log_file", (F.col("_offset") + F.col("_row") - F.col("_first") + 1).cast("int").alias("line_no"),
        "file_time", "line")


def read_song_files(spark: SparkSession, location: str) -> DataFrame:
    """Every file under ``location`` (nested folders included) as (song_file, doc)."""
    return (spark.read.option("recursiveFileLookup", "true").option("wholetext", "true")
            .text(location)
            .select(F.col("_metadata.file_path").alias("song_file"), F.col("value").alias("doc")))
