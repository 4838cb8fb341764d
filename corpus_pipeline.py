"""Prepare a training corpus from raw documents, one stage after the other.

Each stage takes (spark, docs, data_dir), reads what else it needs from the data folder,
and returns the documents that go on, with the columns they came with. The last stage adds
``token_ids``. ``run`` writes every stage's result to the shared scratch folder, so a lost
executor never costs more than the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm import decontamination, near_copies, personal_data, quality, tokens
from encore.llm.labelled import training_labels
from encore.session import scratch_path, stored


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = quality.fit_quality(docs, training_labels(spark, data_dir))
    return quality.score_quality(docs, model).where(F.col("found.score") >= quality.ACCEPT).select("row.*")


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    return near_copies.drop_near_copies(docs, size=5, percent=80)


def unseen_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no more than traces of benchmark items."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def private_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data masked and ``n_chars`` following the text."""
    clean = personal_data.mask_personal_data(docs)
    return clean.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def tokenized_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents with their token ids, checked by decoding them again.

    The ids are stored in between: a task that encodes and decodes keeps two Python
    workers, each with tables of its own, and executors pay for both.
    """
    vocabulary = tokens.read_vocabulary(tokens.tokenizer_file())
    encoded = tokens.encode_texts(docs, vocabulary).select(F.col("row").withField("token_ids", F.col("found.ids")).alias("row")).select("row.*")
    decoded = tokens.decode_texts(stored(encoded, "token-ids"), vocabulary, "token_ids")
    same = F.col("text") == F.coalesce("row.text", F.lit(""))
    checked = F.when(same, F.col("row")).otherwise(F.raise_error(F.lit("a text changed when its tokens were decoded")))
    return decoded.select(checked.alias("row")).select("row.*")


STAGES = [
    ("quality classifier", good_documents),
    ("n-gram Jaccard join", distinct_documents),
    ("benchmark decontamination", unseen_documents),
    ("personal data", private_documents),
    ("byte-pair encoding", tokenized_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of a data folder after all stages."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
