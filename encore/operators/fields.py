"""Which fields a raw JSON log holds, by type and time of delivery."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.raw_json import allow_repeated_keys, fence, one_object

#: First word of Spark's name for the type of a VARIANT value, where it isn't a number.
JSON_TYPES = {"STRING": "string", "BOOLEAN": "boolean", "OBJECT": "object", "ARRAY": "array", "VOID": "null"}


def json_type(value: Column) -> Column:
    """The JSON type of a VARIANT: string, number, boolean, object, array or null."""
    name = F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)
    known = F.create_map(*[F.lit(x) for pair in JSON_TYPES.items() for x in pair])
    return F.coalesce(F.try_element_at(known, name), F.lit("number"))


def field_profile(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per top-level key and JSON type over all lines that are exactly one object.

    A column of ``columns`` that some line lacks gets one more row, of type ``absent``. Each
    row has the number of lines and their first and last ``file_time``. Where a line repeats
    a key, its last value counts. Lines are summed up before the shuffle, so what moves
    follows the number of different fields.
    """
    allow_repeated_keys(lines.sparkSession)
    objects = fence(lines.select("file_time", one_object(F.col("line")).alias("object")).where("object IS NOT NULL"))
    keyed = fence(objects.select("file_time", F.variant_get("object", "$", "map<string,variant>").alias("values")))
    field = lambda name, kind: F.struct(name.alias("field"), kind.alias("value_type"))
    present = F.transform(F.map_entries("values"), lambda e: field(e["key"], json_type(e["value"])))
    expected = F.array(*[F.lit(c) for c in columns])
    absent = F.transform(F.array_except(expected, F.map_keys("values")), lambda c: field(c, F.lit("absent")))
    found = keyed.select("file_time", F.explode(F.concat(present, absent)).alias("f"))
    return found.groupBy("f.field", "f.value_type").agg(
        F.count(F.lit(1)).alias("lines"), F.min("file_time").alias("first_file_time"), F.max("file_time").alias("last_file_time"),
    ).select("field", "value_type", F.col("field").isin(*columns).alias("in_schema"), "lines", "first_file_time", "last_file_time")
