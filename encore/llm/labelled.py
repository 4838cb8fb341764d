"""Labelled documents for fitting classifiers, with a fixed quarter of ids held out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def held_out(id_col: Column) -> Column:
    """The fixed quarter of ids never used for learning."""
    return F.coalesce(F.crc32(id_col.cast("string")) % 4 == 2, F.lit(False))


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return labels.where(~held_out(labels["doc_id"]))


def labelled_texts(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str,
                   most: int) -> DataFrame:
    """_id, _label and _text of at most ``most`` labelled documents, the same ones on every run.

    Rows without an id or label are left out; an id with several labels counts with its
    largest. The broadcast side holds ``most`` ids at most.
    """
    known = (labels.where(labels[id_col].isNotNull() & labels[label_col].isNotNull())
             .groupBy(labels[id_col].alias("_id")).agg(F.max(label_col).alias("_label"))
             .orderBy(F.xxhash64("_id"), "_id").limit(most))
    texts = docs.select(docs[id_col].alias("_id"), docs[text_col].alias("_text"))
    return texts.join(F.broadcast(known), "_id")
