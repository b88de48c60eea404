import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from emberline.session import materialize
from tests.billing import values
from tests.llm import corpus

LABELS_SCHEMA = "doc_id long, toxic int"


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    # The insult and the email address are synthetic.
    toxic_texts = {
        n: f"grux! {corpus.generate_text(n, 60)} grux. grux" for n in range(0, 100, 5)
    }
    clean_texts = {
        n: corpus.generate_text(n, 200) for n in range(100) if n not in toxic_texts
    }
    edge_cases = {
        100: clean_texts[1],
        101: clean_texts[2].split("\n")[0] + "\nIts own second line.",
        102: clean_texts[3].replace(" ", "  ") + " more",
        103: "Write to jo.doe@example.org today.",
        104: None,
        105: corpus.generate_text(105, 30_000),
        None: "A text without an id.",
    }
    labels_df = corpus.create_df(
        spark, LABELS_SCHEMA, [(n, int(n in toxic_texts)) for n in range(100)]
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    rows = [*(toxic_texts | clean_texts | edge_cases).items(), (103, edge_cases[103])]
    docs_df = corpus.with_conflicting_columns(corpus.create_documents_df(spark, rows))
    docs_df = docs_df.withColumns(
        {"n_chars": F.length("text").cast("long"), "score": F.lit("own")}
    )

    input_dtypes, texts_by_stage = docs_df.dtypes, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)), name)
        texts_by_stage[name] = dict(values(docs_df, "doc_id", "text"))
        assert (
            docs_df.dtypes == input_dtypes
            and docs_df.filter("n_chars != length(text)").isEmpty()
        )
    assert corpus.preserves_conflicting_columns(corpus.collect_records(docs_df))

    expected = clean_texts | edge_cases
    assert texts_by_stage["toxicity"] == expected
    expected |= {101: "Its own second line.", 104: ""}
    del expected[100]
    assert texts_by_stage["line_dedup"] == expected
    del expected[102]
    assert texts_by_stage["near_duplicates"] == expected
    assert (
        "jo.doe" not in texts_by_stage["pii"][103]
        and texts_by_stage["pii"] | {103: edge_cases[103]} == expected
    )

    pieces_df = corpus_pipeline.pack_sequences(spark, docs_df, str(tmp_path))
    token_counts = values(
        pieces_df.groupBy("doc_id", "doc_tokens").agg(F.sum(F.length("ids")) / 4)
    )
    times_packed = {
        doc_id: packed_tokens / doc_tokens
        for doc_id, doc_tokens, packed_tokens in token_counts
    }
    assert times_packed == dict.fromkeys(expected, 1) | {103: 2}


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_corpus_and_null_text(spark, tmp_path, rows):
    corpus.create_documents_df(spark, rows).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    corpus.create_df(spark, LABELS_SCHEMA, []).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    pieces_df = corpus_pipeline.run(spark, str(tmp_path))
    assert values(pieces_df, "doc_id", "ids") == [(1, b"\1\0\0\0")] * len(rows)
