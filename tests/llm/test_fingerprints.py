import hashlib
import random
import re
from collections import Counter

import pytest

from emberline.llm.fingerprints import compare_fingerprints, fingerprint, root_hash
from tests.billing import values
from tests.llm import corpus


def compare_text_pairs(spark, pairs, **options):
    pairs_df = corpus.create_df(
        spark, "n long, old string, new string", [(n, *p) for n, p in enumerate(pairs)]
    )
    fingerprints_df = pairs_df.withColumns(
        {column: fingerprint(column, **options) for column in ("old", "new")}
    )
    results = corpus.collect_records(
        compare_fingerprints(
            corpus.with_conflicting_columns(fingerprints_df), "old", "new"
        )
    )
    assert corpus.preserves_conflicting_columns(results)
    return sorted(results, key=lambda row: row["n"])


def extract_span_texts(text, spans):
    return [text[span["start"] :][: span["length"]] for span in spans]


def test_root_hash_matches_reference_merkle_tree(spark):
    def hash_parts(*parts):
        return hashlib.sha256(" ".join(parts).encode()).hexdigest()

    def compute_expected_root(text):
        sections = [[]]
        for line in (text or "").split("\n"):
            sections[-1].append(hash_parts("paragraph", line))
            if not line.encode().strip() or sections[-1][-1][0] in "01":
                sections.append([])
        return hash_parts(
            "root", *(hash_parts("section", *leaves) for leaves in sections if leaves)
        )

    texts = [
        *corpus.EDGE_CASE_TEXTS,
        "a\nb",
        "b\na",
        "a\nb\n",
        "a\nb",
        corpus.generate_text(0, 3000),
    ]
    result_df = corpus.create_documents_df(spark, enumerate(texts)).select(
        "doc_id", root_hash(fingerprint("text"))
    )
    assert values(result_df) == list(enumerate(map(compute_expected_root, texts)))


def test_edits_in_long_text_are_located_and_change_few_subtrees(spark):
    lines = [f"línea 🙂 {n}" for n in range(50_000)]
    old = "\n".join(lines)
    new = "\n".join(["new start", *lines[:700], "changed", *lines[702:]])
    (row,) = compare_text_pairs(spark, [(old, new)])
    assert extract_span_texts(old, row["comparison"]["removed"]) == [
        "\n".join(lines[700:702])
    ]
    assert extract_span_texts(new, row["comparison"]["added"]) == [
        "new start",
        "changed",
    ]
    assert len(set(row["new"].split()) - set(row["old"].split())) <= 5


def test_similarity_is_length_weighted_paragraph_overlap(spark):
    rng = random.Random(0)
    texts = [
        "\n".join(rng.choices(["", "a", "bb", "cccc", "é" * 9], k=12))
        for _ in range(40)
    ]
    pairs = [*zip(texts, texts[1:]), (None, ""), ("a\nb", "b\na"), ("a", "b")]
    for pair, row in zip(pairs, compare_text_pairs(spark, pairs), strict=True):
        old, new = (Counter((text or "").split("\n")) for text in pair)
        shared_length, total_length = (
            sum(len(line) + 1 for line in c.elements()) for c in (old & new, old + new)
        )
        assert row["comparison"]["likeness"] == pytest.approx(
            2 * shared_length / total_length
        )


def test_edit_within_paragraph_is_reported_at_sentence_level(spark):
    sentences = [f"Frase 🙂 {n}{'.!?…'[n % 4]}" for n in range(20_000)]
    old = " ".join(sentences)
    new = " ".join([*sentences[:700], "It is 3.5 now.", *sentences[702:]])
    (row,) = compare_text_pairs(spark, [(old, new)])
    assert extract_span_texts(old, row["comparison"]["removed"]) == [
        " ".join(sentences[700:702])
    ]
    assert extract_span_texts(new, row["comparison"]["added"]) == ["It is 3.5 now."]

    (paragraph_level_row,) = compare_text_pairs(
        spark, [(old, new)], with_sentences=False
    )
    assert extract_span_texts(new, paragraph_level_row["comparison"]["added"]) == [new]
    assert paragraph_level_row["new"].split()[0] == row["new"].split()[0]


def test_similarity_counts_shared_sentences_regardless_of_paragraph_boundaries(spark):
    rng = random.Random(0)
    fragments = ["A. ", "Bb! ", "c.d ", "é? ", "A.", " ", "\n"]
    texts = ["".join(rng.choices(fragments, k=20)) for _ in range(40)]
    pairs = list(zip(texts, texts[1:]))
    for pair, row in zip(pairs, compare_text_pairs(spark, pairs), strict=True):
        old, new = (Counter(re.split(r"(?<=[.!?]) |\n", text)) for text in pair)
        shared_length, total_length = (
            sum(len(sentence) + 1 for sentence in c.elements())
            for c in (old & new, old + new)
        )
        assert row["comparison"]["likeness"] == pytest.approx(
            2 * shared_length / total_length
        )


def test_handles_null_fingerprints_and_empty_input(spark):
    df = corpus.create_documents_df(spark, [(None, None)]).withColumn(
        "tree", fingerprint("text")
    )
    assert values(compare_fingerprints(df, "tree", "text"), "comparison") == [(None,)]
    assert compare_text_pairs(spark, []) == []
