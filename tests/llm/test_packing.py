import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from emberline.llm import packing, queries
from emberline.llm.packing import SequenceLimits
from tests.billing import values
from tests.llm import corpus

TOKENIZER_PATH = queries.vocabulary_file(queries.PACKING_TOKENIZER)
REFERENCE_TOKENIZER = Tokenizer.from_file(str(TOKENIZER_PATH))
EXAMPLE = "example long, ids array<int>, loss_mask array<boolean>"


def encode_document(text):
    return [*REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids, 1]


def unpack_token_ids(ids):
    return np.frombuffer(ids, "<i4").tolist()


def group_contiguous_pieces(pieces, key_col, position_col):
    """Group pieces by ``key_col`` in ``position_col`` order, asserting no gaps or overlaps."""
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[position_col]):
        assert piece[position_col] == sum(
            previous["length"] for previous in groups[piece[key_col]]
        )
        groups[piece[key_col]].append(piece)
    return groups


def test_bin_packing_pairs_high_and_low_loss_token_counts():
    # Packing by length alone would put both long examples in one sequence and leave the other two
    # needing a sequence each.
    demands = np.array([[50, 50, 45, 45], [1, 1, 1, 1], [5, 5, 40, 40]])
    bins, _ = packing.pack_bins(demands, np.array([100, 8, 50]))
    assert sorted(bins[:2]) == sorted(bins[2:]) == [0, 1]


def test_instruction_packing_respects_token_segment_and_loss_limits(spark):
    rng = random.Random(0)
    limits = SequenceLimits(tokens=128, segments=4, loss_tokens=64)
    examples = {}
    for example_id in range(600):
        length, prompt_fraction = rng.choice([3, 20, 40, 70, 300]), rng.random()
        ids = rng.choices(range(50_000), k=length)
        examples[example_id] = (
            ids,
            [i >= prompt_fraction * length for i in range(length)],
        )
    examples_df = corpus.create_df(
        spark, EXAMPLE, [(n, *content) for n, content in examples.items()]
    )
    pieces = corpus.collect_records(
        packing.pack_examples(corpus.with_conflicting_columns(examples_df), limits)
    )

    assert corpus.preserves_conflicting_columns(pieces)
    assert examples == {
        example_id: (
            unpack_token_ids(b"".join(piece["ids"] for piece in group)),
            list(b"".join(piece["loss_mask"] for piece in group)),
        )
        for example_id, group in group_contiguous_pieces(
            pieces, "example", "start"
        ).items()
    }
    fill_ratios = np.array(
        [
            [
                sum(p["length"] for p in group),
                len(group),
                sum(sum(p["loss_mask"]) for p in group),
            ]
            for group in group_contiguous_pieces(
                pieces, "sequence_id", "offset"
            ).values()
        ]
    ) / [128, 4, 64]
    # Each full-length piece needs its own sequence; the rest need capacity for their total demand.
    is_full_piece = (fill_ratios[:, 0] == 1) & (fill_ratios[:, 1] == 1 / 4)
    min_sequences = is_full_piece.sum() + fill_ratios[~is_full_piece].sum(axis=0).max()
    assert fill_ratios.max() <= 1 and len(fill_ratios) < 1.05 * min_sequences


def test_packs_edge_case_examples(spark):
    rows = [
        (1, None, None),
        (2, [], [True]),
        (3, [7, None, 8], [True, True]),
        (None, [9], None),
    ]
    pieces_df = packing.pack_examples(
        corpus.create_df(spark, EXAMPLE, [*rows, rows[-1]])
    )
    actual = [
        (n, unpack_token_ids(ids), mask)
        for n, ids, mask in values(pieces_df, "example", "ids", "loss_mask")
    ]
    assert actual == [(None, [9], b"\0"), (None, [9], b"\0"), (3, [7, 8], b"\1\0")]


def test_many_identical_rows_are_packed_in_chunks(spark):
    examples_df = spark.range(25_000).selectExpr(
        "array(1, 2) AS ids", "array(true) AS loss_mask"
    )
    sequences_df = (
        packing.pack_examples(examples_df, SequenceLimits(8, 8, 8))
        .groupBy("sequence_id")
        .sum("length")
    )
    assert values(sequences_df.groupBy("sum(length)").count()) == [(8, 6250)]


def test_edge_case_documents_are_packed_losslessly_regardless_of_partitioning(spark):
    texts = {
        **dict(enumerate(corpus.EDGE_CASE_TEXTS)),
        None: corpus.generate_text(0, 50_000),
    }
    docs_df = corpus.create_documents_df(spark, texts.items())
    results = [
        packing.pack_pieces(
            packing.split_documents(docs_df.repartition(n), TOKENIZER_PATH, 1), 10_000
        )
        for n in (1, 3)
    ]
    assert values(results[0]) == values(results[1])
    assert {doc_id: encode_document(text) for doc_id, text in texts.items()} == {
        doc_id: unpack_token_ids(b"".join(piece["ids"] for piece in group))
        for doc_id, group in group_contiguous_pieces(
            corpus.collect_records(results[0]), "doc_id", "start"
        ).items()
    }


def test_sequences_are_padded_unless_length_is_power_of_two(spark):
    rows = [(1, [1] * 10, [True] * 10), (2, [2] * 3, None), (3, [3] * 8, None)]
    limits = SequenceLimits(16, 2, 16)
    pieces_df = packing.pack_examples(corpus.create_df(spark, EXAMPLE, rows), limits)
    sequences = values(
        packing.assemble_sequences(pieces_df, 9, limits), "ids", "loss_mask", "segments"
    )
    assert [
        (unpack_token_ids(ids), list(mask), segments)
        for ids, mask, segments in sequences
    ] == [
        ([1] * 10 + [2] * 3 + [9] * 3, [1] * 10 + [0] * 6, [10, 3]),
        ([3] * 8, [0] * 8, [8]),
    ]


def test_empty_input_returns_no_pieces(spark):
    assert packing.pack_examples(corpus.create_df(spark, EXAMPLE, [])).collect() == []
    assert packing.estimate_max_pieces(corpus.create_documents_df(spark, [])) == 0


def test_rejects_invalid_limits():
    with pytest.raises(ValueError, match="positive"):
        SequenceLimits(segments=0)
    with pytest.raises(ValueError, match="exceeds"):
        packing.pack_bins(np.array([[9], [1], [1]]), np.array([8, 8, 8]))


def test_packing_plan_covers_all_tokens_with_little_padding(spark, samples):
    data_dir = samples / "sf0.01"
    pieces = corpus.collect_records(queries.packing_plan(spark, str(data_dir)))
    pieces_by_doc = group_contiguous_pieces(pieces, "doc_id", "start")
    for row in pq.read_table(data_dir / "documents.parquet").to_pylist():
        ids, doc_pieces = (
            np.array(encode_document(row["text"]), "<u4"),
            pieces_by_doc[row["doc_id"]],
        )
        assert sum(piece["length"] for piece in doc_pieces) == len(ids)
        for piece in doc_pieces:
            checksum = zlib.crc32(ids[piece["start"] :][: piece["length"]])
            assert (piece["ids_crc32"], piece["doc_tokens"]) == (checksum, len(ids))
    sequences = group_contiguous_pieces(pieces, "sequence_id", "offset").values()
    lengths = [sum(piece["length"] for piece in sequence) for sequence in sequences]
    assert max(lengths) <= 2048 and np.mean(lengths) > 0.99 * 2048
