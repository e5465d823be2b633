"""From raw documents to token ids for training.

Each stage takes the session, the documents that the stage before it kept,
and the folder of the source tables.  ``run`` stores what a stage returns
before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitlake.llm import mixing, near_text, personal_data, pieces, quality
from fitlake.llm.common import new_folder
from fitlake.llm.queries import GOOD_FROM, tokenizer_path
from fitlake.sources.tables import read_source

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = quality.fit_quality(docs, read_source(spark, sf_dir, "labels"))
    return quality.score_quality(docs, model, into="__score").where(F.col("__score") >= GOOD_FROM).select(*COLUMNS)


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_text.keep_first_of_near_texts(docs).select(*COLUMNS)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    clean = personal_data.redact_personal_data(docs)
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that all sources weigh the same."""
    return mixing.mix_sources(docs, copy=None).select(*COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Turn the texts into SentencePiece ids."""
    encoded = pieces.encode_pieces(docs, tokenizer_path("piece_bpe_32k.model"))
    return encoded.select("doc_id", "lang", "source", F.size("piece_ids").alias("n_pieces"), "piece_ids")


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_distinct),
    ("personal data", hide_personal_data),
    ("source mix", balance_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``; the last one's rows."""
    folder = new_folder(spark, "corpus")
    docs = read_source(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
