"""Toxicity scoring with multiple-instance learning: train on document labels, score sentences.

Each sentence's toxicity probability is a logistic function of its words and their character
n-grams. A document is toxic if any of its sentences is (noisy-OR). Fitting this to document labels
trains the sentence model, which can then locate the offending sentences. An insult contributes the
same amount regardless of document length.

Weights are constrained to be non-negative, so polite words cannot offset an insult.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberline.llm.batches import (
    Batches,
    derive_columns,
    flatten_bytes,
    flatten_lists,
    to_list_array,
    map_batches,
    release_memory,
    sizes_to_offsets,
    slice_batches,
    to_struct_array,
)
from emberline.llm.words import IndexedWords, build_split_table, split_words
from emberline.session import materialize

GRAM_BYTES = (4, 5)

# Feature selection: a feature must reach the minimum odds ratio for toxicity and pass a G-test at
# p = 0.001. The most significant features are kept, up to MAX_FEATURES.
MIN_ODDS_RATIO = 8
MIN_G_STATISTIC = 10.83
MAX_FEATURES = 20_000

# Number of gradient steps, learning rate, and L1 and L2 regularisation strengths.
STEPS, STEP_SIZE = 400, 0.1
LASSO, RIDGE = 0.2, 0.02

# Fraction of sentences masked in each step. Without dropout, a few insults would explain all toxic
# documents, and others that mostly co-occur with them would get no weight.
DROPOUT = 0.3

# Noisy-OR leak: the probability that a document is labelled toxic with no toxic sentence. Without
# it, such labels would be attributed to all sentences equally, inflating the scores of long texts.
LEAK = 0.03

_UNTRAINED_BIAS = -16.0
_SEPARATORS = [byte for byte in range(0x80) if not chr(byte).isalnum()]
_WORD_SPLIT_TABLE = build_split_table(_SEPARATORS, set(range(256)) - set(_SEPARATORS))
_SENTENCE_END = r"[.!?…][^\pL\pN]*\s|[\n。！？]"


@dataclass(frozen=True)
class ToxicityModel:
    """A sentence's logit is ``bias`` plus its feature weights. ``features`` is sorted."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def train(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 40_000,
    max_occurrences: int = 4_000_000,
) -> ToxicityModel:
    """Train a model on ``labels``, which has columns ``doc_id`` and ``toxic`` (0 or 1).

    Training uses at most ``max_examples`` labelled documents, sampled by id hash, and fewer if
    their selected features occur more than ``max_occurrences`` times. Texts are never collected to
    the driver.

    Labels with a null id or value are ignored, and conflicting labels for an id resolve to toxic.
    Unless both classes are present, the model is left untrained and scores every text 0.
    """
    sampled_labels = materialize(
        labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.bool_or(F.col("toxic").cast("boolean")).alias("toxic"))
        .withColumn("lot", F.xxhash64("doc_id"))
        .orderBy("lot")
        .limit(max_examples),
        "labels",
    )
    examples = documents.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    toxic_rate = sampled_labels.agg(F.avg(F.col("toxic").cast("int"))).first()[0]
    features = np.empty(0, np.int64)
    if toxic_rate not in (None, 0, 1):
        features = _select_features(examples, toxic_rate)
    if not len(features):
        return ToxicityModel(features, np.empty(0), _UNTRAINED_BIAS)

    bags = derive_columns(
        examples,
        "text",
        "n_sentences long, occurrences array<struct<sentence int, feature int>>",
        lambda texts: _find_feature_occurrences(texts, features),
        drop=["doc_id", "text"],
    )
    n_occurrences = F.size("occurrences")
    preceding_count = F.sum(n_occurrences).over(Window.orderBy("lot")) - n_occurrences
    bags = bags.withColumn("earlier", preceding_count).filter(
        F.col("earlier") < max_occurrences
    )
    model = _fit_noisy_or(bags.toArrow(), features)
    release_memory()
    return model


def score(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Add ``score``, ``predicted`` (1 if ``score >= threshold``) and ``offending`` columns.

    ``offending`` lists the sentences that reach the threshold individually. If only the document
    does, it lists the top-scoring sentence, including ties. Each span has a zero-based ``start``
    and a ``length`` in code points, and a ``score``. Only the text is used; null or empty text
    scores 0. Each input row yields one output row, so empty input gives empty output. Long texts
    are not truncated, and existing columns with these three names are overwritten.
    """
    spans_type = "array<struct<start long, length long, score double>>"
    return derive_columns(
        documents,
        "text",
        f"score double, predicted int, offending {spans_type}",
        lambda texts: _score(texts, model, threshold),
    )


class _ParsedTexts(NamedTuple):
    """Texts split into sentences and words, with the features of each distinct word."""

    words: IndexedWords
    sentence_bounds: np.ndarray
    text_bounds: np.ndarray
    feature_words: np.ndarray
    features: np.ndarray

    def known(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct-word index and the index into ``features`` of each feature match."""
        indices = (
            pc.index_in(self.features, pa.array(features)).fill_null(-1).to_numpy()
        )
        return self.feature_words[indices >= 0], indices[indices >= 0]


def _parse_texts(texts: pa.Array) -> _ParsedTexts:
    words = split_words(
        texts, _WORD_SPLIT_TABLE
    )  # Each word keeps its trailing punctuation.
    distinct = words.distinct.cast(pa.string())
    ends_sentence = pc.match_substring_regex(distinct, _SENTENCE_END).to_numpy(
        zero_copy_only=False
    )
    starts_sentence = np.append(True, ends_sentence[words.sequence])
    starts_sentence[words.bounds] = True
    sentence_bounds = np.flatnonzero(starts_sentence)

    normalized = pc.utf8_lower(pc.replace_substring_regex(distinct, r"[^\pL\pN]+", ""))
    padded = pc.binary_join_element_wise("<", normalized, ">", "").cast(pa.binary())
    hashes = map(xxhash.xxh3_64_intdigest, padded.to_numpy(zero_copy_only=False))
    word_idx = [np.arange(len(padded))]
    features = [np.fromiter(hashes, np.uint64).view(np.int64)]
    data, bounds = flatten_bytes(padded)
    byte_to_word = np.repeat(word_idx[0], np.diff(bounds))
    ngrams = data.astype(
        np.int64
    )  # Short n-grams fit in one integer, so they need no hashing.
    for length in range(2, max(GRAM_BYTES) + 1):
        ngrams = ngrams[:-1] << 8 | data[length - 1 :]
        if length in GRAM_BYTES:
            within_word = np.flatnonzero(
                byte_to_word[: len(ngrams)] == byte_to_word[length - 1 :]
            )
            word_idx.append(byte_to_word[within_word])
            features.append(ngrams[within_word])
    text_bounds = np.searchsorted(sentence_bounds, words.bounds)
    return _ParsedTexts(
        words, sentence_bounds, text_bounds, *map(np.concatenate, (word_idx, features))
    )


def _parent_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def _count_features(batches: Batches) -> Batches:
    """Count feature occurrences in toxic and all documents, deduplicating words per document."""
    for batch in slice_batches(batches):
        parsed = _parse_texts(batch["text"])
        n_words = len(parsed.words.distinct)
        pairs = pc.unique(
            _parent_indices(parsed.words.bounds) << 32 | parsed.words.sequence
        ).to_numpy()
        word_idx = pairs & 0xFFFFFFFF
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[pairs >> 32]
        counts = {
            "feature": parsed.features,
            "toxic": np.bincount(word_idx[is_toxic], minlength=n_words)[
                parsed.feature_words
            ],
            "total": np.bincount(word_idx, minlength=n_words)[parsed.feature_words],
        }
        grouped = pa.table(counts).group_by("feature", use_threads=False)
        sums = grouped.aggregate([("toxic", "sum"), ("total", "sum")])
        yield from sums.rename_columns(list(counts)).to_batches()


def _select_features(examples: DataFrame, toxic_rate: float) -> np.ndarray:
    counts = (
        map_batches(examples, _count_features, "feature long, toxic long, total long")
        .groupBy("feature")
        .agg(F.sum("toxic").alias("toxic"), F.sum("total").alias("total"))
    )
    toxic, total = F.col("toxic"), F.col("total")
    non_toxic = total - toxic
    g_statistic = sum(
        F.when(
            observed > 0, 2 * observed * F.log(observed / (total * prior))
        ).otherwise(0.0)
        for observed, prior in ((toxic, toxic_rate), (non_toxic, 1 - toxic_rate))
    )
    selected = (
        counts.filter(
            toxic * (1 - toxic_rate) >= MIN_ODDS_RATIO * non_toxic * toxic_rate
        )
        .filter(g_statistic >= MIN_G_STATISTIC)
        .orderBy(g_statistic.desc(), "feature")
        .limit(MAX_FEATURES)
    )
    return np.sort(selected.toArrow()["feature"].to_numpy())


def _find_feature_occurrences(texts: pa.Array, features: np.ndarray) -> list[pa.Array]:
    parsed = _parse_texts(texts)
    word_idx, feature_idx = parsed.known(features)
    feature_counts = np.bincount(word_idx, minlength=len(parsed.words.distinct))
    word_features = to_list_array(
        feature_idx[np.argsort(word_idx)], sizes_to_offsets(feature_counts)
    )
    matched_features, word_bounds = flatten_lists(
        word_features.take(parsed.words.sequence)
    )
    sentence_idx = _parent_indices(word_bounds[parsed.sentence_bounds])
    bounds = word_bounds[parsed.words.bounds]
    sentence_idx -= parsed.text_bounds[_parent_indices(bounds)]
    occurrences = to_struct_array(
        sentence=sentence_idx.astype(np.int32), feature=matched_features
    )
    return [pa.array(np.diff(parsed.text_bounds)), to_list_array(occurrences, bounds)]


def _fit_noisy_or(bags: pa.Table, features: np.ndarray) -> ToxicityModel:
    """Maximise the likelihood of the labels with Adam.

    A document is non-toxic with probability ``exp(-hazard)``, where the hazard is the sum of the
    softplus of its sentence logits. Sentences without features all have the same logit, so only
    their count is needed.
    """
    is_toxic = bags["toxic"].to_numpy()
    n_sentences = bags["n_sentences"].to_numpy()
    occurrences, bounds = flatten_lists(bags["occurrences"].combine_chunks())
    position, feature_idx = (field.to_numpy() for field in occurrences.flatten())
    sentence_keys, sentence_idx = np.unique(
        _parent_indices(bounds) << 32 | position, return_inverse=True
    )
    bag_idx = sentence_keys >> 32
    n_featureless = n_sentences - np.bincount(bag_idx, minlength=len(is_toxic))

    params = np.append(
        np.zeros(len(features)), np.log(is_toxic.sum() / n_sentences.sum())
    )
    weights, (first_moment, second_moment) = params[:-1], np.zeros((2, len(params)))
    rng = np.random.default_rng(0)
    for step in range(1, STEPS + 1):
        bias = params[-1]
        keep_mask = rng.random(len(bag_idx)) >= DROPOUT
        sentence_hazard = np.logaddexp(
            0, bias + keep_mask * np.bincount(sentence_idx, weights[feature_idx])
        )
        hazard = (
            LEAK
            + np.bincount(bag_idx, sentence_hazard, len(is_toxic))
            + n_featureless * np.logaddexp(0, bias)
        )
        grad_hazard = np.where(is_toxic, -1 / np.expm1(hazard.clip(max=50)), 1)
        grad_logit = grad_hazard[bag_idx] * -np.expm1(-sentence_hazard)
        gradient = np.append(
            np.bincount(feature_idx, grad_logit[sentence_idx], len(features))
            + LASSO
            + RIDGE * weights,
            grad_logit.sum() + grad_hazard @ n_featureless / (1 + np.exp(-bias)),
        )
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.05 * (gradient**2 - second_moment)
        params -= (
            STEP_SIZE
            * (1 - step / STEPS)
            * first_moment
            / (np.sqrt(second_moment) + 1e-8)
        )
        weights.clip(min=0, out=weights)
    return ToxicityModel(features[weights > 0], weights[weights > 0], float(params[-1]))


def _score(texts: pa.Array, model: ToxicityModel, threshold: float) -> list[pa.Array]:
    parsed = _parse_texts(texts)
    words = parsed.words
    text_idx = _parent_indices(parsed.text_bounds)
    word_idx, feature_idx = parsed.known(model.features)
    word_logits = np.bincount(word_idx, model.weights[feature_idx], len(words.distinct))
    logits = model.bias + np.add.reduceat(
        word_logits[words.sequence], parsed.sentence_bounds[:-1]
    )
    # Subtract the bias-only hazard so that length alone cannot make a text toxic.
    hazards = np.logaddexp(0, logits) - np.logaddexp(0, model.bias)
    sentence_scores = -np.expm1(-hazards)
    scores = -np.expm1(-np.bincount(text_idx, hazards, len(texts)).astype(float))

    max_scores = np.zeros(len(texts))
    np.maximum.at(max_scores, text_idx, sentence_scores)
    cutoffs = np.where(scores >= threshold, np.minimum(max_scores, threshold), np.inf)
    offending = np.flatnonzero(sentence_scores >= cutoffs[text_idx])
    word_lengths = pc.utf8_length(words.distinct.cast(pa.string())).to_numpy()
    starts = sizes_to_offsets(word_lengths[words.sequence])[parsed.sentence_bounds]
    spans = to_struct_array(
        start=starts[offending] - starts[parsed.text_bounds[text_idx[offending]]],
        length=np.diff(starts)[offending],
        score=sentence_scores[offending],
    )
    return [
        pa.array(scores),
        pa.array((scores >= threshold).astype(np.int32)),
        to_list_array(spans, np.searchsorted(offending, parsed.text_bounds)),
    ]
