"""Queries that run the operators with production settings on a directory of corpus tables.

Results contain digests instead of texts and token ids so they can be compared across runs.
Vocabulary files are read from ``vocab_dir``, which defaults to ``$TOKENIZER_DIR``.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.llm import (
    embedding_dedup,
    jaccard,
    line_dedup,
    packing,
    pii,
    sentence_pieces,
    token_counts,
    toxicity,
)
from emberline.session import new_scratch_path

PIECE_MODEL = "piece_bpe_32k.model"
COUNTING_TOKENIZER = "byte_bpe_50k.json"
PACKING_TOKENIZER = "word_bpe_49k.json"

CONTEXT_TOKENS = 1024
DOCUMENT_END_ID = 1

# Spark config holding the pseudonymisation secret. The default is public and for trial runs only.
SURROGATE_KEY_SETTING = "spark.emberline.pii.secret"
DEFAULT_SURROGATE_KEY = "trial"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def vocabulary_file(name: str, vocab_dir: str | None = None) -> Path:
    directory = vocab_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return Path(directory) / name


def piece_round_trip(
    spark: SparkSession, data_dir: str, vocab_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its ids and decoded text."""
    model_file = vocabulary_file(PIECE_MODEL, vocab_dir)
    return sentence_pieces.round_trip(_read_texts(spark, data_dir), model_file).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, offending sentences and holdout flag."""
    scored_df = train_and_score_toxicity(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "labels")
    )
    return scored_df.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted", "offending"
    )


def train_and_score_toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Train a model with a quarter of the labels held out for evaluation, then score all documents."""
    return toxicity.score(
        documents, toxicity.train(documents, labels.filter(~_is_held_out()))
    )


def pseudonymised_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its PII replaced by surrogate values."""
    pseudonymised_df = pii.pseudonymise(
        _read_texts(spark, data_dir), surrogate_key(spark)
    )
    return pseudonymised_df.withColumn(
        "n_replaced", F.size("replacements").cast("long")
    )


def surrogate_key(spark: SparkSession) -> str:
    return spark.conf.get(SURROGATE_KEY_SETTING, DEFAULT_SURROGATE_KEY)


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of embeddings linked by cosine similarity >= 0.9."""
    return embedding_dedup.find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings")
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines seen in earlier documents; return line counts and a digest of the remaining text."""
    deduped_df = line_dedup.drop_repeated_lines(_read_texts(spark, data_dir))
    return deduped_df.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def shingle_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return connected components of documents with four-word-shingle Jaccard similarity >= 0.85."""
    return jaccard.find_near_duplicate_groups(
        _read_texts(spark, data_dir), jaccard.SimilarityConfig(4, 0.85)
    )


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    vocab_dir: str | None = None,
    cache_dir: str | None = None,
) -> DataFrame:
    """Return byte and token counts per document, using a new cache if ``cache_dir`` is not set."""
    counts_df = token_counts.count_tokens(
        _read_texts(spark, data_dir),
        vocabulary_file(COUNTING_TOKENIZER, vocab_dir),
        cache_dir or new_scratch_path(spark, "token-counts"),
    )
    return counts_df.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def packing_plan(
    spark: SparkSession, data_dir: str, vocab_dir: str | None = None
) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    documents = _read_texts(spark, data_dir)
    pieces = split_with_checksums(documents, vocab_dir).drop("ids", "loss_mask")
    return packing.pack_pieces(pieces, packing.estimate_max_pieces(documents)).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def split_with_checksums(
    documents: DataFrame, vocab_dir: str | None = None
) -> DataFrame:
    """Split documents into pieces for packing and add a checksum of each piece's token ids."""
    tokenizer_file = vocabulary_file(PACKING_TOKENIZER, vocab_dir)
    pieces = packing.split_documents(
        documents.select("doc_id", "text"), tokenizer_file, DOCUMENT_END_ID
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2
