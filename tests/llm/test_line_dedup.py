import random
import zlib

from emberline.llm import queries, queries_sql
from emberline.llm.line_dedup import drop_repeated_lines, build_keep_bitmaps
from emberline.session import temporary_conf
from tests.billing import values
from tests.comparison import assert_matches_sql
from tests.llm import corpus

FOOTER = "All rights reserved"


def test_only_lowest_doc_id_keeps_all_occurrences_of_repeated_line(spark):
    rows = [
        (7, f"\t{FOOTER.upper()} \r\nnine char\nÄpfelkuchen\n\nééééééééé\nten chars!"),
        (3, f"{FOOTER}\nnine char\näpfelkuchen\n{FOOTER}\nééééééééé\nten chars!"),
    ]
    assert values(drop_repeated_lines(corpus.create_documents_df(spark, rows))) == [
        (3, rows[1][1], 6, 0),
        (7, "nine char\nÄpfelkuchen\n\nééééééééé", 6, 2),
    ]
    (bitmap,) = build_keep_bitmaps(corpus.create_documents_df(spark, rows)).collect()
    assert (bitmap.doc_id, zlib.decompress(bitmap.keep)) == (7, bytes([0b01111000]))


def test_deduplicates_skewed_lines_across_partitions_and_batches(spark, tmp_path):
    rng = random.Random(0)
    lines = (
        [FOOTER] * 30
        + ["a second hot line"] * 20
        + [f"line number {n}" for n in range(50)]
    )
    rows = [
        (n, "\n".join(rng.choices(lines, k=6))) for n in rng.sample(range(9999), 300)
    ]
    corpus.create_documents_df(spark, rows).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    with (
        temporary_conf(spark, "spark.sql.adaptive.coalescePartitions.enabled", False),
        temporary_conf(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 7),
    ):
        result_df = queries.repeated_lines(spark, str(tmp_path))
        assert_matches_sql(result_df, queries_sql.REPEATED_LINES, tmp_path)


def test_empty_input_returns_no_rows(spark):
    assert drop_repeated_lines(corpus.create_documents_df(spark, [])).collect() == []


def test_query_matches_sql(spark, sample):
    assert_matches_sql(
        queries.repeated_lines(spark, sample), queries_sql.REPEATED_LINES, sample
    )
