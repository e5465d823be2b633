"""Jobs that apply each text operator to its whole table.

Each takes ``(spark, source_dir)``, reads the Parquet tables in that folder
and returns one row per row of its table, unless it says otherwise.
Tokenizer files lie in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitlake.llm import alignment, mixing, near_text, near_vectors, outliers, packing, personal_data, pieces, quality, token_files, warc
from fitlake.llm.common import new_folder
from fitlake.sources.tables import read_source

#: Texts at or above this probability count as good: a wrongly dropped text
#: costs more than a poor one that stays.
GOOD_FROM = 0.3


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_vector_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links and groups of the vectors that share a label."""
    return near_vectors.near_vector_groups(read_source(spark, source_dir, "embeddings"), threshold=0.93)


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents repeated so that all sources weigh the same."""
    return mixing.mix_sources(read_source(spark, source_dir, "documents"))


def personal_data_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    docs = read_source(spark, source_dir, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(docs).drop("text")
    base = personal_data.span_digest("spans", personal_data.BASE_KINDS)
    return found.select(
        "doc_id", *(personal_data.span_count("spans", k).alias(f"n_{k}") for k in personal_data.BASE_KINDS),
        F.sha2(base.cast("binary"), 256).alias("base_sha256"), personal_data.span_digest("spans").alias("spans"),
    )


def piece_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's SentencePiece ids, and whether decoding them gives
    the text back."""
    docs, model = read_source(spark, source_dir, "documents").select("doc_id", "text"), tokenizer_path("piece_bpe_32k.model")
    return pieces.round_trip(docs, model).select(
        "doc_id", F.size("piece_ids").alias("n_pieces"), "piece_ids", (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("restored")
    )


def near_text_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their shingles."""
    return near_text.near_text_groups(read_source(spark, source_dir, "documents"), percent=85)


def text_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's counts and the verdict of the quality rules."""
    return outliers.judge_texts(read_source(spark, source_dir, "documents"))


def page_archives(spark: SparkSession, source_dir: str) -> DataFrame:
    """The pages written to WARC files, as read back from them."""
    folder = new_folder(spark, "archives")
    files = warc.write_archives(read_source(spark, source_dir, "pages"), folder)
    return warc.read_archives(files, folder, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def document_token_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents' token ids written to files, as read back from them."""
    folder = new_folder(spark, "tokens")
    files = token_files.write_token_files(read_source(spark, source_dir, "documents"), folder, tokenizer_path("byte_bpe_50k.json"))
    return token_files.read_token_files(files, folder).select(
        "doc_id", "start", "n_tokens", token_files.crc32_of("ids").alias("ids_crc32")
    )


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents in as few sequences of at most 4096 tokens as possible."""
    return packing.pack_documents(read_source(spark, source_dir, "documents"), tokenizer_path("word_bpe_49k.json"))


def token_alignment(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece tokenizer line up in
    every document."""
    docs = read_source(spark, source_dir, "documents")
    return alignment.align_documents(docs, tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model"))
