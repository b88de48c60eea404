"""Replace PII with realistic surrogates, using only built-in Spark functions.

Each value maps to one surrogate across the corpus, regardless of formatting, which preserves
references between mentions. Distinct values never share a surrogate, and no surrogate is a real
value from the corpus. Given names are exempt from the last rule: they are permuted within their
list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.llm.batches import columns_except
from emberline.llm.pii_entities import (
    has_mention,
    classify_mention,
    mention_pattern,
    extract_names,
)
from emberline.llm.pii_surrogates import (
    canonicalise,
    propose_surrogate,
    match_mention_format,
)
from emberline.operators.skew import skew_safe_join
from emberline.session import materialize

MAX_ATTEMPTS = 64

_ENTITY_COLUMNS = ["kind", "value"]


def pseudonymise(documents: DataFrame, key: str) -> DataFrame:
    """Replace PII in ``text`` and list each ``kind`` and ``surrogate`` in ``replacements``, in order.

    Anyone who knows ``key`` can test guesses of the original values. The key appears in query plans
    unless it is redacted with ``spark.sql.redaction.string.regex``.

    Returns one row per input row, including rows with null or duplicate ids. Texts without PII,
    including null and empty ones, are returned unchanged with no replacements. Long texts are
    scanned in full, empty input returns no rows, and apart from ``text``, only an existing
    ``replacements`` column is overwritten.
    """
    row = F.struct(*columns_except(documents, "text", "replacements")).alias("row")
    rows = documents.select(
        row, "doc_id", F.xxhash64("text").alias("text_hash"), "text"
    )
    # Most texts contain no PII and are neither materialized nor shuffled.
    has_pii = F.coalesce(has_mention(F.col("text")), F.lit(False))
    pii_rows = materialize(
        rows.filter(has_pii)
        .withColumn("names", extract_names(F.col("text")))
        .withColumn(
            "mentions", F.regexp_extract_all("text", mention_pattern(F.col("names")), 0)
        ),
        "pii-found",
    )
    mentions = (
        pii_rows.select(
            "doc_id", "text_hash", F.posexplode("mentions").alias("position", "mention")
        )
        .withColumn("kind", classify_mention(F.col("mention")))
        .withColumn("value", canonicalise(F.col("kind"), F.col("mention")))
    )
    mentions = materialize(mentions, "pii-mentions")
    surrogates = assign_surrogates(mentions.select(*_ENTITY_COLUMNS), key)

    formatted = match_mention_format(
        F.col("mention"), F.col("kind"), F.col("surrogate")
    )
    replacement = F.struct("kind", formatted.alias("surrogate")).alias("replacement")
    sorted_replacements = F.array_sort(F.collect_set(F.struct("position", replacement)))
    replacements = (
        skew_safe_join(
            mentions, surrogates, _ENTITY_COLUMNS, spread_by=["doc_id", "position"]
        )
        .groupBy("doc_id", "text_hash")
        .agg(sorted_replacements["replacement"].alias("replacements"))
    )
    unchanged = rows.filter(~has_pii).select(
        "row", "text", F.array().alias("replacements")
    )
    return (
        _apply_replacements(pii_rows, replacements)
        .union(unchanged)
        .select("row.*", "text", "replacements")
    )


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Assign one ``surrogate`` to each distinct ``kind`` and canonical ``value``.

    Each attempt generates a candidate for every pending value. A candidate is rejected if it is a
    real value or is already assigned. If several values get the same candidate, it is assigned to
    the smallest.
    """
    pending = entities.distinct()
    real_values = pending.filter("kind != 'given_name'").select(
        "kind", F.col("value").alias("surrogate")
    )
    assigned = None
    for attempt in range(MAX_ATTEMPTS):
        reserved = (
            real_values
            if assigned is None
            else real_values.unionByName(assigned.drop("value"))
        )
        accepted = materialize(
            pending.withColumn(
                "surrogate",
                propose_surrogate(F.col("kind"), F.col("value"), key, attempt),
            )
            .unionByName(reserved, allowMissingColumns=True)
            .groupBy("kind", "surrogate")
            .agg(
                F.min("value").alias("value"),
                F.every(F.col("value").isNotNull()).alias("free"),
            )
            .filter("free")
            .drop("free"),
            "pii-surrogates",
        )
        assigned = accepted if assigned is None else assigned.unionByName(accepted)
        pending = materialize(
            pending.join(accepted, _ENTITY_COLUMNS, "left_anti"), "pii-waiting"
        )
        if pending.isEmpty():
            return assigned
    raise RuntimeError(
        f"No free surrogates are left for values of kind {pending.first().kind}."
    )


def _apply_replacements(pii_rows: DataFrame, replacements: DataFrame) -> DataFrame:
    segments = F.zip_with(
        F.split("text", mention_pattern(F.col("names"))),
        "replacements",
        lambda preceding_text, replacement: F.concat_ws(
            "", preceding_text, replacement["surrogate"]
        ),
    )
    replacements = replacements.toDF("edited_id", "edited_hash", "replacements")
    joined = pii_rows.join(
        replacements, F.expr("doc_id <=> edited_id AND text_hash = edited_hash")
    )
    return joined.select("row", F.concat_ws("", segments).alias("text"), "replacements")
