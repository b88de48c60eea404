"""Cached token counting, which avoids encoding a text twice with the same tokenizer."""

import hashlib
from collections.abc import Callable
from pathlib import Path

import pyarrow as pa
import tokenizers
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.llm.batches import columns_except, derive_columns
from emberline.llm.tokenization import BroadcastVocabulary, build_text_encoder
from emberline.operators.skew import skew_safe_join
from emberline.session import materialize
from emberline.sources import files

CACHE_SCHEMA = "digest binary, n_tokens long"


def count_tokens(
    documents: DataFrame,
    tokenizer_file: str | Path,
    cache_dir: str,
    normalise: Callable[[Column], Column] = lambda text: text,
) -> DataFrame:
    """Replace ``text`` with ``n_bytes`` and ``n_tokens``, without adding special tokens.

    ``cache_dir`` is a shared directory that need not exist yet. It is partitioned by tokenizer
    version, with counts keyed by the SHA-256 of the normalised text. Only distinct cache misses are
    encoded, and their counts are appended. Interrupted or concurrent runs at worst write duplicates.

    Null text is replaced with an empty string before applying ``normalise``, which can, for
    example, collapse whitespace that the tokenizer ignores. Counts are computed on the normalised
    text, so cache entries are valid regardless of which normalisation produced them.

    Returns one row per input row, including rows with null or duplicate ids. Empty text has zero
    tokens. Long texts are not truncated, empty input yields empty output, and existing ``n_bytes``
    and ``n_tokens`` columns are overwritten.
    """
    spark = documents.sparkSession
    tokenizer = BroadcastVocabulary(spark, tokenizer_file, build_text_encoder)
    partition_dir = (
        f"{cache_dir.rstrip('/')}/tokenizer={tokenizer_version(tokenizer.content)}"
    )
    text = normalise(F.coalesce("text", F.lit("")))
    digest = F.unhex(F.sha2(text, 256)).alias("digest")

    passthrough_cols = columns_except(documents, "text", "n_bytes", "n_tokens")
    row = F.struct(
        *passthrough_cols, F.octet_length(text).cast("long").alias("n_bytes")
    )
    keyed_df = materialize(documents.select(row.alias("row"), digest), "digests")
    lookup_df = materialize(
        keyed_df.select("digest")
        .distinct()
        .join(_read_cached_counts(spark, partition_dir), "digest", "left")
        .groupBy("digest")
        .agg(F.min("n_tokens").alias("n_tokens")),
        "cached-counts",
    )
    counts_df = lookup_df.filter("n_tokens IS NOT NULL")
    misses_df = materialize(
        lookup_df.filter("n_tokens IS NULL").select("digest"), "misses"
    )

    if not misses_df.isEmpty():
        # Duplicates are dropped map-side. If the misses are small enough to broadcast, the
        # optimizer pushes the join below the shuffle, so only uncached texts are shuffled.
        texts_df = documents.select(digest, text.alias("text")).dropDuplicates(
            ["digest"]
        )
        counted_df = derive_columns(
            texts_df.join(misses_df, "digest", "left_semi"),
            "text",
            "n_tokens long",
            lambda texts: [pa.array(tokenizer.built.count(texts))],
            drop=["text"],
        )
        new_counts_df = materialize(counted_df, "new-counts")
        new_counts_df.write.mode("append").parquet(partition_dir)
        counts_df = counts_df.unionByName(new_counts_df)

    return skew_safe_join(keyed_df, counts_df, ["digest"]).select("row.*", "n_tokens")


def tokenizer_version(definition: bytes) -> str:
    """Hash the library version and tokenizer definition, which determine a text's token count."""
    library_version = f"tokenizers {tokenizers.__version__}\n"
    return hashlib.sha256(library_version.encode() + definition).hexdigest()


def _read_cached_counts(spark: SparkSession, partition_dir: str) -> DataFrame:
    paths = [partition_dir] if files.list_names(spark, partition_dir) else []
    return spark.read.schema(CACHE_SCHEMA).parquet(*paths)
