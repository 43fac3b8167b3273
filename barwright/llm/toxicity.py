"""Toxicity classification by multiple-instance learning: a sentence-level model trained on document-level labels.

A document is toxic if any of its sentences is, so its score is the noisy-OR ``1 - prod(1 - p)`` of the sentence
probabilities. Expressed as the *hazard* ``-log(1 - p)``, this is a simple sum. A sentence's probability is a logistic
function of its word weights, rescaled to 0 when no word has a weight so that length alone never makes a document toxic.
"""

import math
import re
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwright.llm.corpus import TextMapper, filter_texts, map_texts, texts
from barwright.runtime import scratch_table

_SENTENCE = re.compile(r"[^\s.!?。！？][^.!?。！？\n]*[.!?。！？]*")
_WORD = re.compile(r"\w+")

# A word's features are the word itself and its prefixes of these lengths, which generalize to unseen inflections.
STEM_LENGTHS = (4, 5, 6, 7, 8)
_WORD_END = "$"

# Intercept: a sentence's log-odds before its word weights are added.
_BASE_LOGIT = -2.0

# Feature selection thresholds: minimum count in toxic documents, and minimum ratio of toxic rate to clean rate.
_MIN_SUPPORT = 2
_MIN_LIFT = 3.0

# L2 regularization spreads weight across a document's predictive words; L1 zeroes out uninformative words.
_L2_PENALTY = 2.0
_L1_PENALTY = 0.1
_TRAINING_STEPS = 300
_LEARNING_RATE = 0.15

_WORD_CACHE_SIZE = 300_000


def _hazard(evidence: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, _BASE_LOGIT + evidence) - np.logaddexp(0, _BASE_LOGIT)


@dataclass(frozen=True)
class ToxicityModel:
    """Positive feature ``weights`` and the noisy-OR ``leak``, the hazard of a document with no weighted words."""

    weights: Mapping[str, float]
    leak: float

    def word_weight(self, word: str) -> float:
        features = [
            word + _WORD_END,
            *(word[:length] for length in STEM_LENGTHS if length <= len(word)),
        ]
        return sum(map(self.weights.get, features, repeat(0.0)))


class _SentenceBags(NamedTuple):
    """Labelled documents as bags of sentences, restricted to words with at least one selected feature."""

    features: list[str]
    # Sparse (word, feature) and (sentence, word) index pairs, followed by the document index of each sentence.
    word_features: tuple[np.ndarray, np.ndarray]
    sentence_words: tuple[np.ndarray, np.ndarray]
    document_of: np.ndarray


def _tokenize_sentences(chunk: list[str]) -> Iterator[tuple]:
    for position, text in enumerate(chunk):
        sentences = [
            words
            for sentence in _SENTENCE.findall(text)
            if (words := _WORD.findall(sentence.lower()))
        ]
        yield position, len(text), sentences


def _stratified_sample(
    docs: DataFrame, labels: DataFrame, max_documents: int, max_chars: int
) -> tuple[pa.Table, dict[bool, int]]:
    """Return a tokenized sample in which each class gets up to half of each limit, and the full class counts."""
    toxic = F.col("toxic")
    sample_key = F.xxhash64("doc_id")
    doc_labels = (
        labels.filter(toxic.isNotNull())
        .groupBy("doc_id")
        .agg(F.bool_or(toxic.cast("boolean")).alias("toxic"))
    )
    matched_labels = scratch_table(
        doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    strata = [
        matched_labels.filter(toxic == value)
        .orderBy(sample_key)
        .limit(max_documents // 2)
        for value in (True, False)
    ]
    sampled_docs = texts(docs).join(
        F.broadcast(scratch_table(strata[0].union(strata[1]))), "doc_id"
    )
    tokenized = scratch_table(
        map_texts(
            sampled_docs,
            lambda: _tokenize_sentences,
            "chars long, sentences array<array<string>>",
            toxic,
        )
    )

    char_budget = {True: max_chars // 2, False: max_chars // 2}
    selected_ids = []
    doc_sizes = tokenized.groupBy(sample_key, "doc_id", "toxic").agg(
        F.sum("chars") + F.count("*")
    )
    for _, doc_id, is_toxic, chars in sorted(doc_sizes.collect()):
        if chars <= char_budget[is_toxic]:
            char_budget[is_toxic] -= chars
            selected_ids.append(doc_id)
    ids_df = docs.sparkSession.createDataFrame(
        pa.table({"doc_id": pa.array(selected_ids, pa.int64())})
    )
    sample = tokenized.join(F.broadcast(ids_df), "doc_id", "left_semi").toArrow()
    return sample.sort_by("doc_id"), dict(
        matched_labels.groupBy("toxic").count().collect()
    )


def _extract_features(words: pa.Array) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Yield ``(word indices, feature names)`` for each feature type: whole words, then each prefix length."""
    yield np.arange(len(words)), pc.binary_join_element_wise(words, _WORD_END, "")
    lengths = pc.utf8_length(words).to_numpy()
    for length in STEM_LENGTHS:
        word_indices = np.flatnonzero(lengths >= length)
        yield word_indices, pc.utf8_slice_codeunits(words.take(word_indices), 0, length)


def _list_offsets(lists: pa.ChunkedArray) -> np.ndarray:
    """Return the start offset of each list, followed by the total element count."""
    return np.append(0, np.cumsum(pc.list_value_length(lists).to_numpy()))


def _build_sentence_bags(
    documents: pa.ChunkedArray, toxic: np.ndarray
) -> _SentenceBags:
    sentences = pc.list_flatten(documents)
    doc_offsets = _list_offsets(documents)
    sentence_offsets = _list_offsets(sentences)
    tokens = pc.list_flatten(sentences).dictionary_encode().combine_chunks()
    word_ids = tokens.indices.to_numpy()

    # NumPy increments a repeated index only once, so these are document frequencies rather than occurrence counts.
    toxic_freq, clean_freq = np.zeros((2, len(tokens.dictionary)), np.int64)
    for is_toxic, (start, end) in zip(toxic, pairwise(sentence_offsets[doc_offsets])):
        (toxic_freq if is_toxic else clean_freq)[word_ids[start:end]] += 1
    base_odds = toxic_freq.sum() / max(clean_freq.sum(), 1)
    features, feature_words, feature_ids = [], [], []
    for word_indices, names in _extract_features(tokens.dictionary):
        encoded = names.dictionary_encode()
        codes = encoded.indices.to_numpy()
        toxic_support, clean_support = (
            np.bincount(codes, freq[word_indices], len(encoded.dictionary))
            for freq in (toxic_freq, clean_freq)
        )
        is_selected = (toxic_support >= _MIN_SUPPORT) & (
            toxic_support >= _MIN_LIFT * base_odds * clean_support
        )
        feature_words.append(word_indices[is_selected[codes]])
        feature_ids.append(
            (len(features) + np.cumsum(is_selected) - 1)[codes[is_selected[codes]]]
        )
        features += encoded.dictionary.filter(pa.array(is_selected)).to_pylist()

    selected_words, word_idx = np.unique_inverse(np.concatenate(feature_words))
    token_positions = np.flatnonzero(
        np.isin(np.arange(len(tokens.dictionary)), selected_words)[word_ids]
    )
    selected_sentences, sentence_idx = np.unique_inverse(
        np.searchsorted(sentence_offsets, token_positions, "right") - 1
    )
    sentence_words = sentence_idx, np.searchsorted(
        selected_words, word_ids[token_positions]
    )
    doc_idx = np.searchsorted(doc_offsets, selected_sentences, "right") - 1
    return _SentenceBags(
        features, (word_idx, np.concatenate(feature_ids)), sentence_words, doc_idx
    )


def _fit(bags: _SentenceBags, toxic: np.ndarray, clean_weight: float) -> ToxicityModel:
    """Minimize the regularized document-level log loss using Adam with box constraints."""
    (word_idx, feature_idx), (sentence_idx, sentence_word_idx) = (
        bags.word_features,
        bags.sentence_words,
    )
    # The last parameter is log(leak), clipped to stay well below the level that would flag a document.
    parameters = np.append(np.full(len(bags.features), 0.5), np.log(0.01))
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(1, _TRAINING_STEPS + 1):
        leak = np.exp(parameters[-1])
        evidence = np.bincount(
            sentence_idx,
            np.bincount(word_idx, parameters[feature_idx])[sentence_word_idx],
        )
        hazard = leak + np.bincount(bags.document_of, _hazard(evidence), len(toxic))
        doc_grad = np.where(toxic, np.exp(-hazard) / np.expm1(-hazard), clean_weight)
        sentence_grad = doc_grad[bags.document_of] / (
            1 + np.exp(-_BASE_LOGIT - evidence)
        )
        feature_grad = np.bincount(
            feature_idx,
            np.bincount(sentence_word_idx, sentence_grad[sentence_idx])[word_idx],
        )
        gradient = np.append(
            feature_grad + _L1_PENALTY + _L2_PENALTY * parameters[:-1],
            leak * doc_grad.sum(),
        )
        first_moment += (gradient - first_moment) * 0.1
        second_moment += (gradient**2 - second_moment) * 0.01
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        parameters -= (
            _LEARNING_RATE * min(1, 3 - 3 * step / _TRAINING_STEPS) * direction
        )
        parameters = np.append(
            np.maximum(parameters[:-1], 0),
            np.clip(parameters[-1], np.log(1e-4), np.log(0.25)),
        )
    weights = {
        name: weight
        for name, weight in zip(bags.features, parameters.tolist())
        if weight > 0
    }
    return ToxicityModel(weights, float(np.exp(parameters[-1])))


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 8_000,
    max_chars: int = 20_000_000,
) -> ToxicityModel:
    """Train a toxicity model on the ``docs`` that have a ``toxic`` flag in ``labels``.

    Training uses a deterministic stratified sample of at most ``max_documents`` whole documents and ``max_chars``
    characters, which also bounds the model size. Each class gets up to half of each limit and is reweighted to its
    true proportion. Null labels are ignored, and a document with multiple labels is toxic if any of them is true.
    Without toxic examples, the model classifies nothing as toxic.
    """
    sample, class_counts = _stratified_sample(docs, labels, max_documents, max_chars)
    toxic = sample["toxic"].to_numpy()
    if not toxic.any():
        return ToxicityModel({}, 0.0)
    clean_weight = (
        class_counts.get(False, 0)
        / max((~toxic).sum(), 1)
        / (class_counts[True] / toxic.sum())
    )
    # Otherwise Arrow retains the memory of the sample and its unsorted copy for the lifetime of the application.
    pa.default_memory_pool().release_unused()
    bags = _build_sentence_bags(sample["sentences"], toxic)
    del sample
    pa.default_memory_pool().release_unused()
    return _fit(bags, toxic, clean_weight)


class _ToxicityResult(NamedTuple):
    score: float
    toxic: bool
    offending: list[tuple[int, int, float]]


def _make_scorer_factory(
    spark: SparkSession, model: ToxicityModel, threshold: float
) -> Callable[[], Callable[[str], _ToxicityResult]]:
    """Broadcast the model and return a factory that creates a text scorer for each task."""
    broadcast_model = spark.sparkContext.broadcast((dict(model.weights), model.leak))
    hazard_threshold = -math.log1p(-threshold)

    def make_scorer() -> Callable[[str], _ToxicityResult]:
        local_model = ToxicityModel(*broadcast_model.value)
        get_weight = lru_cache(_WORD_CACHE_SIZE)(local_model.word_weight)

        def score(text: str) -> _ToxicityResult:
            scored_sentences = [
                (float(_hazard(evidence)), *match.span())
                for match in _SENTENCE.finditer(text)
                if (evidence := sum(map(get_weight, _WORD.findall(match[0].lower()))))
            ]
            total_hazard = remaining_hazard = local_model.leak + sum(
                hazard for hazard, _, _ in scored_sentences
            )
            offending = []
            for hazard, start, end in sorted(
                scored_sentences, key=lambda sentence: -sentence[0]
            ):
                if remaining_hazard >= hazard_threshold:
                    offending.append((start, end, -math.expm1(-hazard)))
                    remaining_hazard -= hazard
            return _ToxicityResult(
                -math.expm1(-total_hazard), total_hazard >= hazard_threshold, offending
            )

        return score

    return make_scorer


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``score``, ``toxic`` (whether the score reaches ``threshold``) and ``offending`` sentences.

    ``offending`` is the smallest set of sentences whose removal would bring the document below the threshold, sorted
    by descending score and then by position. Each has ``start`` and ``end`` (code points, end exclusive) and its own
    ``score``. Null and empty texts get the baseline score from the leak term. Duplicate rows are scored separately.
    Runs in one shuffle-free pass.
    """
    make_scorer = _make_scorer_factory(docs.sparkSession, model, threshold)

    def make_mapper() -> TextMapper:
        score = make_scorer()
        return lambda chunk: (
            (position, *score(text)) for position, text in enumerate(chunk)
        )

    schema = "score double, toxic boolean, offending array<struct<start: long, end: long, score: double>>"
    return map_texts(docs, make_mapper, schema)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Drop documents that :func:`score_toxicity` flags as toxic, preserving all columns, in one shuffle-free pass."""
    make_scorer = _make_scorer_factory(docs.sparkSession, model, threshold)

    def make_predicate() -> Callable[[str], bool]:
        score = make_scorer()
        return lambda text: not score(text).toxic

    return filter_texts(docs, make_predicate)
