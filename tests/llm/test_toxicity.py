import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from emberline.llm import queries, toxicity
from tests.billing import values
from tests.llm import corpus

LABELS_SCHEMA = "doc_id long, toxic int"

# Synthetic placeholders for real insults.
INSULTS = ["grux", "zwelch", "quorf", "jixxy"]


@pytest.fixture(scope="module")
def model(spark):
    rng, rows = random.Random(0), []
    for doc_id in range(400):
        words = corpus.generate_text(doc_id, rng.choice([30, 200, 900])).split(" ")
        for _ in range(3 * (doc_id % 5 == 0)):
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
        rows.append((doc_id, " ".join(words)))
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(402)]
    edge_case_labels = [(None, 1), (1, None), (0, 0), (999, 1)]
    edge_case_rows = [(400, None), (401, ""), (None, "grux"), rows[0]]
    return toxicity.train(
        corpus.with_conflicting_columns(
            corpus.create_documents_df(spark, rows + edge_case_rows)
        ),
        corpus.with_conflicting_columns(
            corpus.create_df(spark, LABELS_SCHEMA, labels + edge_case_labels)
        ),
    )


def test_offending_sentences_are_located_from_document_labels(spark, model):
    sentences = [
        "Café 🙂 ba ko. ",
        "You GRUX, mi ru!\n",
        corpus.generate_text(7, 5000) + " ",
        "So zwelch",
    ]
    (row,) = toxicity.score(
        corpus.create_documents_df(spark, [(1, "".join(sentences))]), model
    ).collect()
    assert [row.text[s.start : s.start + s.length] for s in row.offending] == sentences[
        1::2
    ]
    assert row.score == pytest.approx(
        1 - np.prod([1 - s.score for s in row.offending]), abs=0.01
    )


def test_scores_all_edge_case_rows(spark, model):
    rows = [
        *enumerate(corpus.EDGE_CASE_TEXTS),
        (None, corpus.generate_text(9, 20_000)),
        *[(99, "a quorf")] * 2,
    ]
    docs_df = corpus.with_conflicting_columns(corpus.create_documents_df(spark, rows))
    docs_df = docs_df.withColumn("score", F.lit(7))
    scored = corpus.collect_records(toxicity.score(docs_df, model))
    assert len(scored) == len(rows) and corpus.preserves_conflicting_columns(scored)
    for row in scored:
        assert 0 <= row["score"] <= bool(row["text"])
        assert row["predicted"] == len(row["offending"]) == (row["doc_id"] == 99)


@pytest.mark.parametrize("labels", [[], [(1, 1)], [(1, 0), (2, 1)]])
def test_predicts_non_toxic_with_insufficient_training_data(spark, labels):
    docs_df = corpus.create_documents_df(spark, [(1, "ba ko")])
    model = toxicity.train(docs_df, corpus.create_df(spark, LABELS_SCHEMA, labels))
    assert values(toxicity.score(docs_df, model), "predicted") == [(0,)]
    assert toxicity.score(corpus.create_documents_df(spark, []), model).collect() == []


def test_held_out_f1_score_exceeds_threshold(spark, samples):
    data_dir = str(samples / "sf0.1")
    scores_df = queries.toxicity_scores(spark, data_dir).filter("held_out")
    eval_df = scores_df.join(queries.read_table(spark, data_dir, "labels"), "doc_id")
    ids, predicted, actual = np.array(values(eval_df, "doc_id", "predicted", "toxic")).T
    assert all(zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in ids)
    assert 2 * (predicted & actual).sum() / (predicted.sum() + actual.sum()) > 0.9


def test_held_out_labels_do_not_leak_into_training(spark, samples):
    docs_df, labels_df = (
        queries.read_table(spark, samples / "sf0.01", t)
        for t in ("documents", "labels")
    )
    flipped_labels_df = labels_df.withColumn(
        "toxic", F.expr("if(crc32(string(doc_id)) % 4 = 2, 1 - toxic, toxic)")
    )
    scores = [
        values(queries.train_and_score_toxicity(docs_df, df), "score")
        for df in (labels_df, flipped_labels_df)
    ]
    assert scores[0] == scores[1]
