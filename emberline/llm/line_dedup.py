"""Line-level deduplication: remove lines that already appear in an earlier document.

Only 128-bit line hashes are shuffled. They are range-partitioned by hash, document and position,
so even a line that appears in every document is spread across many tasks. Each task streams
through its sorted partition, holding one first occurrence at a time. The result is a compressed
bitmap per document, which can be persisted and applied whenever the texts are next read.
"""

import zlib
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.llm.batches import (
    Batches,
    columns_except,
    derive_columns,
    flatten_lists,
    to_list_array,
    map_batches,
    to_struct_array,
)
from emberline.operators.skew import skew_safe_join
from emberline.session import materialize

# How the partition scan classifies a line occurrence:
# _REPEAT: a duplicate, because an earlier document contains the line.
# _DOUBT: unresolved; it is in the partition's first document for a line that may also appear in
#     an earlier partition.
# _CLAIM: records the first document of a line that may continue into later partitions.
_REPEAT, _DOUBT, _CLAIM = range(3)


def build_keep_bitmaps(documents: DataFrame, min_length: int = 10) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``n_dropped`` and ``keep`` per document with lines to drop.

    Texts are split on line feeds. A line's deduplication key is the line with ASCII whitespace
    trimmed and A-Z lowercased. A key of at least ``min_length`` code points is kept only in the
    smallest ``doc_id`` that contains it, including any repeats there. ``keep`` is a zlib-compressed
    bitmap with one bit per line, most significant bit first.

    Rows with the same id count as one document, though each text gets its own bitmap. Null ids
    count as a single id that sorts last.
    """
    texts = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    hashed = derive_columns(
        texts,
        "text",
        "n_lines int, lines array<struct<line binary, position int>>",
        lambda texts: _hash_lines(texts, min_length),
        drop=["text"],
    )
    # Materialize because range partitioning makes an extra pass to sample the boundaries.
    occurrences = materialize(
        hashed.select("*", F.inline("lines")).drop("lines"), "lines"
    )
    sort_keys = ["line", F.asc_nulls_last("doc_id"), "text_hash", "position"]
    partitioned = occurrences.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    schema = partitioned.withColumn("finding", F.lit(_REPEAT)).schema
    findings = materialize(
        map_batches(partitioned, _find_duplicate_lines, schema), "line-findings"
    )

    finding = F.col("finding")
    owners = (
        findings.filter(finding == _CLAIM)
        .groupBy("line")
        .agg(F.min("doc_id").alias("owner"))
    )
    unresolved = findings.filter(finding == _DOUBT)
    unresolved = skew_safe_join(unresolved, owners, ["line"], spread_by=["doc_id"])
    duplicates = findings.filter(finding == _REPEAT).unionByName(
        unresolved.filter(~F.col("doc_id").eqNullSafe(F.col("owner"))).drop("owner")
    )
    dropped = duplicates.groupBy("doc_id", "text_hash", "n_lines").agg(
        F.collect_set("position").alias("positions")
    )
    return derive_columns(
        dropped.withColumn("n_dropped", F.size("positions").cast("long")),
        F.struct("n_lines", "positions"),
        "keep binary",
        _compress_bitmaps,
        drop=["n_lines", "positions"],
    )


def apply_bitmaps(documents: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Filter the lines of each row's ``text`` by its bitmap, and add ``n_lines`` and ``n_dropped``.

    A null or empty text counts as one empty line and is returned as an empty string. A text with
    all lines dropped is also returned empty. Long texts are not truncated, empty input returns no
    rows, and existing ``n_lines`` and ``n_dropped`` columns are overwritten.
    """
    rows = documents.select(
        F.struct(*columns_except(documents, "text", "n_lines", "n_dropped")).alias(
            "row"
        ),
        F.col("doc_id").alias("id"),
        "text",
    )
    join_condition = F.col("id").eqNullSafe(F.col("doc_id")) & (
        F.xxhash64("text") == F.col("text_hash")
    )
    joined = rows.join(bitmaps, join_condition, "left").select(
        "row", "text", "keep", F.coalesce("n_dropped", F.lit(0)).alias("n_dropped")
    )
    filtered = derive_columns(
        joined,
        F.struct("text", "keep"),
        "text string, n_lines long",
        _filter_lines,
        ["keep"],
    )
    return filtered.select("row.*", "text", "n_lines", "n_dropped")


def drop_repeated_lines(documents: DataFrame, min_length: int = 10) -> DataFrame:
    """Deduplicate lines across documents.

    See ``build_keep_bitmaps`` and ``apply_bitmaps`` for how nulls and duplicates are handled.
    """
    return apply_bitmaps(documents, build_keep_bitmaps(documents, min_length))


def _hash_lines(texts: pa.Array, min_length: int) -> list[pa.Array]:
    lines, offsets = flatten_lists(
        pc.split_pattern(pc.ascii_lower(texts.fill_null("")), "\n")
    )
    keys = pc.ascii_trim_whitespace(lines)
    eligible = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_length)
    key_bytes = keys.take(eligible).cast(pa.binary()).to_numpy(zero_copy_only=False)
    eligible_offsets = np.searchsorted(eligible, offsets)
    occurrences = to_struct_array(
        line=pa.array(map(xxhash.xxh3_128_digest, key_bytes), pa.binary()),
        position=(eligible - np.repeat(offsets[:-1], np.diff(eligible_offsets))).astype(
            np.int32
        ),
    )
    return [
        pa.array(np.diff(offsets), pa.int32()),
        to_list_array(occurrences, eligible_offsets),
    ]


def _find_duplicate_lines(batches: Batches) -> Batches:
    """Classify sorted occurrences, carrying the current line's first occurrence across batches."""

    def with_finding(rows: pa.RecordBatch, finding: int) -> pa.RecordBatch:
        return rows.append_column(
            "finding", pa.repeat(pa.scalar(finding, pa.int32()), len(rows))
        )

    carryover, first_line = [], None
    for batch in batches:
        rows = pa.concat_batches([*carryover, batch])
        lines = rows["line"]
        if first_line is None:
            first_line = lines[0]
        is_run_start = np.append(
            True, pc.not_equal(lines[1:], lines[:-1]).to_numpy(zero_copy_only=False)
        )
        run_starts = np.flatnonzero(is_run_start)[np.cumsum(is_run_start) - 1]
        doc_codes = (
            rows["doc_id"].dictionary_encode(null_encoding="encode").indices.to_numpy()
        )
        is_duplicate = (doc_codes != doc_codes[run_starts])[len(carryover) :]
        yield with_finding(batch.filter(is_duplicate), _REPEAT)
        is_unresolved = pc.and_not(pc.equal(batch["line"], first_line), is_duplicate)
        yield with_finding(batch.filter(is_unresolved), _DOUBT)
        carryover = [rows.take(run_starts[-1:])]
    yield from (with_finding(row, _CLAIM) for row in carryover)


def _compress_bitmaps(dropped: pa.Array) -> list[pa.Array]:
    n_lines, position_lists = dropped.flatten()
    positions, offsets = flatten_lists(position_lists)
    bitmaps = []
    for count, drop_positions in zip(
        n_lines.to_numpy(), np.split(positions.to_numpy(), offsets[1:-1])
    ):
        keep_mask = np.ones(count, bool)
        keep_mask[drop_positions] = False
        bitmaps.append(zlib.compress(np.packbits(keep_mask), level=1))
    return [pa.array(bitmaps, pa.binary())]


def _filter_lines(marked: pa.Array) -> list[pa.Array]:
    texts, bitmaps = marked.flatten()
    filtered_texts, n_lines = [], []
    text_bytes = texts.cast(pa.binary()).fill_null(b"").to_pylist()
    for text, bitmap in zip(text_bytes, bitmaps.to_pylist()):
        n_lines.append(text.count(b"\n") + 1)
        if bitmap:
            keep_mask = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8))
            text = b"\n".join(compress(text.split(b"\n"), keep_mask.tolist()))
        filtered_texts.append(text)
    return [pa.array(filtered_texts, pa.string()), pa.array(n_lines, pa.int64())]
