"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Hashable, Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "  Leading,  doubled   and trailing spaces. ",
    "tabs\tand\r\nline ends\x0b\x0c and a \x00 null",
    "It's John's; they'll SHOUT 12,345.67 times!",
    "naïve café Straße İstanbul ΟΔΟΣ é     x\u0085 y",
    "漢字のテキスト。 🙂👩‍👩‍👧 \U0010ffff ▁marked ▁▁twice",
    "<s> a  <|endoftext|> b<|startoftext|>\n<|ENDOFTEXT|> </s> <unk> <0x41>",
    " " * 70 + "a" * 300,
]

# Intermediate column names used by operators, plus names that need quoting.
CONFLICTING_COLUMN_NAMES = (
    "row key root id digest salt ways text_hash keep names piece lot group original c0 a.b c`d"
).split()


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table)


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return create_df(spark, "doc_id long, text string", rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit("own").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def preserves_conflicting_columns(rows: list[dict]) -> bool:
    return all(row[name] == "own" for row in rows for name in CONFLICTING_COLUMN_NAMES)


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def generate_text(seed: int, num_words: int) -> str:
    """Generate synthetic text with ten words per sentence and fifty words per line."""
    rng = random.Random(seed)
    syllables = "ba ko mi ru sen tal vo ne pli dor an the".split()
    separators = {9: ". ", 19: ". ", 29: ". ", 39: ". ", 49: ".\n"}
    return "".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3)))
        + separators.get(i % 50, " ")
        for i in range(num_words)
    ).strip()


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
