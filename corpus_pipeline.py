"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. Results are materialized as Parquet in the shared
directory, so losing an executor recomputes at most part of one stage.

All stages accept full-length texts and empty tables. Rows with the same id and text are treated as
one document and are kept or dropped together. All stages but the last pass other columns through
unchanged, regardless of their names, except that ``n_chars`` is updated to match the text.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.llm import jaccard, line_dedup, packing, pii, queries
from emberline.llm.batches import columns_except
from emberline.session import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a model trained on ``labels``. Keep null or empty text."""
    labels = queries.read_table(spark, sf_dir, "labels")
    scored = queries.train_and_score_toxicity(_nest_columns(docs), labels)
    return _unnest_columns(scored.filter("predicted = 0"), docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that also appear in a document with a lower id.

    Documents with no remaining lines are dropped. Null text becomes an empty string.
    """
    deduped = line_dedup.drop_repeated_lines(_nest_columns(docs)).filter(
        "n_dropped < n_lines"
    )
    return _update_char_count(_unnest_columns(deduped, docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each group of near-duplicates.

    Uses a Jaccard similarity threshold of 0.8 on five-word shingles. Texts with no words are never
    grouped and are always kept.
    """
    return jaccard.drop_near_duplicates(
        docs, jaccard.SimilarityConfig(words=5, threshold=0.8)
    )


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with surrogate values. No rows are dropped, and null text stays null."""
    pseudonymised = pii.pseudonymise(_nest_columns(docs), queries.surrogate_key(spark))
    return _update_char_count(_unnest_columns(pseudonymised, docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and position in a training sequence.

    Null or empty text yields a single piece containing only the end token id.
    """
    return packing.pack_pieces(
        queries.split_with_checksums(docs), packing.estimate_max_pieces(docs)
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("pii", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _nest_columns(docs: DataFrame) -> DataFrame:
    """Nest pass-through columns in a struct so they cannot collide with an operator's output."""
    return docs.select(
        "doc_id", "text", F.struct(*columns_except(docs, "text")).alias("original")
    )


def _unnest_columns(result: DataFrame, docs: DataFrame) -> DataFrame:
    return result.select("original.*", "text").select(*columns_except(docs))


def _update_char_count(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast("long"))
