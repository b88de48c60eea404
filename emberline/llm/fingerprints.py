"""Document fingerprints as Merkle trees: a root over sections, and sections over paragraphs.

A paragraph is a line. A section ends at a blank line, or at a paragraph whose own hash says so, one
in eight. Borders therefore depend on content and not on position, and an insertion changes only the
branch that it falls into. Equal roots mean equal texts; otherwise a comparison descends only into
the sections that differ, and the paragraphs that differ there hold the edits. A paragraph of
several sentences also lists their hashes, which narrow an edit down even in a text of one line.

A fingerprint is one string: the root and the sections, separated by spaces. A node is written as
``hash:size``, a section as ``node=paragraph,paragraph`` and a paragraph as ``node`` or
``node/sentence+sentence``. Sizes are code points, counting the line feed or space that follows.
Parents are computed from whole SHA-256 hashes, but only the root is written in full.
"""

from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.llm.batches import derive_columns
from emberline.llm.expressions import let

HASH_HEX_DIGITS = 16

_SPACE_AFTER_SENTENCE = " (?<=[.!?…] )"

# For sections and then for paragraphs: what stands before a node's children, and between them.
_LEVEL_DELIMITERS = (("=", ","), ("/", "+"))

_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "length": pa.int64()}))
_COMPARISON_TYPE = pa.struct(
    {"likeness": pa.float64(), "removed": _SPANS_TYPE, "added": _SPANS_TYPE}
)

# A node as written in a fingerprint, and where its text begins.
_Node = tuple[str, int]


def fingerprint(text: Column | str, with_sentences: bool = True) -> Column:
    """The fingerprint of a text, in built-in functions. A null text has that of the empty one.

    Without sentences it is several times shorter and locates edits only by paragraph. The root is
    the same either way.
    """

    def leaf(content: Column) -> list[Column]:
        return [
            F.sha2(F.concat(F.lit("paragraph "), content), 256).alias("hash"),
            (F.length(content) + 1).alias("size"),
        ]

    def listed(sentences: Column) -> Column:
        nodes = F.transform(sentences, lambda sentence: F.struct(*leaf(sentence)))
        return F.when(
            F.size(sentences) > 1, F.concat_ws("+", F.transform(nodes, _serialise_node))
        )

    def paragraph(line: Column) -> Column:
        sentences = let(F.split(line, _SPACE_AFTER_SENTENCE), listed)
        return F.struct(
            *leaf(line),
            line.rlike(r"^\s*$").alias("blank"),
            F.when(F.lit(with_sentences), sentences).alias("sentences"),
        )

    def section(paragraphs: Column) -> Column:
        written = F.transform(
            paragraphs, lambda p: F.concat_ws("/", _serialise_node(p), p["sentences"])
        )
        return F.struct(
            _parent_hash("section", paragraphs).alias("hash"),
            F.aggregate(paragraphs["size"], F.lit(0), lambda total, n: total + n).alias(
                "size"
            ),
            F.concat_ws(",", written).alias("paragraphs"),
        )

    def sections(paragraphs: Column) -> Column:
        def closes(number: Column) -> Column:
            own = F.element_at(paragraphs, number)
            return (number == F.size(paragraphs)) | own["blank"] | (own["hash"] < "2")

        def between(before: Column, end: Column) -> Column:
            return let(F.slice(paragraphs, before + 1, end - before), section)

        return let(
            F.filter(F.sequence(F.lit(1), F.size(paragraphs)), closes),
            lambda ends: F.zip_with(
                F.slice(F.array_prepend(ends, 0), 1, F.size(ends)), ends, between
            ),
        )

    def tree(sections: Column) -> Column:
        branches = F.transform(
            sections, lambda s: F.concat_ws("=", _serialise_node(s), s["paragraphs"])
        )
        return F.concat_ws(" ", _parent_hash("root", sections), branches)

    paragraphs = F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), paragraph)
    return let(let(paragraphs, sections), tree)


def root_hash(fingerprint: Column | str) -> Column:
    """The part of a fingerprint that is enough to test or group by equality."""
    return F.substring_index(fingerprint, " ", 1)


def compare_fingerprints(
    versions: DataFrame, old: str, new: str, output: str = "comparison"
) -> DataFrame:
    """Add a struct that compares the fingerprints in two columns, without needing the texts.

    ``likeness`` is the share of both texts that lies in paragraphs or sentences they have in
    common, wherever those stand. ``removed`` lists the other stretches of the old text and
    ``added`` those of the new, by ``start`` (from 0) and ``length`` in code points. Of equal parts
    the earliest are matched. The struct is null if a fingerprint is. Each row gives one row. An
    empty table stays empty, and an input column named ``output`` is replaced.
    """

    def compute(pairs: pa.Array) -> list[pa.Array]:
        olds, news = (side.to_pylist() for side in pairs.flatten())
        return [
            pa.array(
                [a and b and _compare_pair(a, b) for a, b in zip(olds, news)],
                _COMPARISON_TYPE,
            )
        ]

    spans = "array<struct<start long, length long>>"
    field = f"`{output}` struct<likeness double, removed {spans}, added {spans}>"
    pair = F.struct(F.col(old).alias("old"), F.col(new).alias("new"))
    return derive_columns(versions, pair, field, compute)


def _parent_hash(level: str, children: Column) -> Column:
    return F.sha2(F.concat_ws(" ", F.lit(level), children["hash"]), 256)


def _serialise_node(node: Column) -> Column:
    return F.concat_ws(":", F.left(node["hash"], F.lit(HASH_HEX_DIGITS)), node["size"])


def _compare_pair(old: str, new: str) -> tuple[float, list, list]:
    (old_root, *old_sections), (new_root, *new_sections) = old.split(" "), new.split(
        " "
    )
    if old_root == new_root:
        return 1.0, [], []
    removed, added = _find_unmatched_nodes(
        _with_offsets(old_sections, 0), _with_offsets(new_sections, 0)
    )
    for marks in _LEVEL_DELIMITERS:
        removed, added = _find_unmatched_nodes(
            _expand_children(removed, *marks), _expand_children(added, *marks)
        )
    differing = sum(_size(node) for node, _ in removed + added)
    whole = sum(map(_size, old_sections + new_sections))
    return 1 - differing / whole, _merge_spans(removed), _merge_spans(added)


def _size(node: str) -> int:
    return int(node.partition("=")[0].partition("/")[0][HASH_HEX_DIGITS + 1 :])


def _with_offsets(nodes: list[str], start: int) -> list[_Node]:
    placed = []
    for node in nodes:
        placed.append((node, start))
        start += _size(node)
    return placed


def _expand_children(parents: list[_Node], before: str, between: str) -> list[_Node]:
    """The next level down, where a node without children stands for itself."""
    families = (
        _with_offsets(node.split(before)[-1].split(between), start)
        for node, start in parents
    )
    return [child for children in families for child in children]


def _find_unmatched_nodes(
    old: list[_Node], new: list[_Node]
) -> tuple[list[_Node], list[_Node]]:
    def lacking_in(others: list[_Node], nodes: list[_Node]) -> list[_Node]:
        available = Counter(node for node, _ in others)
        left = []
        for node, start in nodes:
            available[node] -= 1
            if available[node] < 0:
                left.append((node, start))
        return left

    return lacking_in(new, old), lacking_in(old, new)


def _merge_spans(paragraphs: list[_Node]) -> list[tuple[int, int]]:
    """Adjacent paragraphs as one stretch, without its last line feed."""
    spans = []
    for node, start in paragraphs:
        end = start + _size(node) - 1
        if spans and sum(spans[-1]) + 1 == start:
            start = spans.pop()[0]
        spans.append((start, end - start))
    return spans
