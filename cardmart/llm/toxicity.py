"""A toxicity classifier: logistic regression on hashed word n-grams and skip-grams.

Training uses FTRL-proximal (McMahan et al., 2013). Its per-coordinate learning rates let the model
learn rare slurs quickly, and its L1 penalty leaves nearly all weights at exactly zero. The labelled
texts are hash-partitioned into shards of a fixed target size, each shard is trained in one task,
and the shard weights are averaged. Training therefore uses every label regardless of volume, and
the model stays small enough to broadcast.

Features are binary and not normalised by length, so an insult carries the same weight in long and
short texts. Repeated occurrences produce a separate feature, which distinguishes sustained abuse
from a single mention. Features use the full 64-bit hash: in a small hash space, the thousands of
word pairs in a long non-toxic text would eventually collide with an insult.

During training each feature is scaled by its absolute log-count ratio between the two classes (Wang
and Manning, 2012), so that few labels are needed to separate insults from the common words around
them. The scale factors are folded into the final weights.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmart.llm.corpus import materialize, select_unique_texts
from cardmart.llm.word_hashes import (
    WHITE_SPACE,
    hash_words,
    sort_per_row,
    iter_text_chunks,
)
from cardmart.operators.joins import broadcast_if_small

# Word offsets for each feature type: unigrams, bigrams, and skip-grams that skip one word.
NGRAM_OFFSETS = ((0,), (0, 1), (0, 2))
# Word prefixes of these lengths are also features, so that inflected forms share weights.
STEM_BYTE_LENGTHS = (4, 5, 6, 7)
ASCII_SEPARATORS = WHITE_SPACE + string.punctuation.encode()
# Non-ASCII whitespace and punctuation.
UNICODE_SEPARATOR_PATTERN = r"[\xA0\xA1\xAB\xBB\xBF\x{2000}-\x{206F}\x{3000}-\x{3002}]"
BIAS_FEATURE = 0
PREFILTER_MASK = (1 << 22) - 1
# Bit flipped in the hash of a repeated feature. It is outside PREFILTER_MASK, so the prefilter
# ignores it.
REPEATED_FEATURE_FLAG = 1 << 62


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    Attributes:
        alpha, beta: A weight's learning rate is alpha / (beta + sqrt(sum of squared gradients)).
        l1, l2: Regularisation strengths. ``l1`` is per epoch.
        epochs: Number of passes over each shard.
        min_texts: Minimum document frequency for a feature to be trained in a shard.
        prior_texts: Smoothing pseudo-count, split evenly between the classes and added to a
            feature's counts before scaling. Keeps the scale factors of rare features small.
        shard_chars: Target number of text characters per training task.
        max_weights: Maximum model size. The weights with the largest magnitude are kept.
    """

    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 2.0
    l2: float = 0.0
    epochs: int = 8
    min_texts: int = 2
    prior_texts: float = 10.0
    shard_chars: int = 16_000_000
    max_weights: int = 1_000_000


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """A sparse model holding the non-zero weights, sorted by feature hash."""

    features: np.ndarray
    weights: np.ndarray

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score``, the toxicity probability of each row's full text.

        A null or empty text gets the same score as any text with no weighted features.
        """
        broadcast_model = documents.sparkSession.sparkContext.broadcast(
            (self.features, self.weights)
        )

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            features, weights = broadcast_model.value
            vocabulary = _Vocabulary(features)
            for chunk in iter_text_chunks(batches):
                feature_indices, row_indices = vocabulary.slots(chunk["text"])
                margins = np.bincount(
                    row_indices, weights[feature_indices], minlength=len(chunk)
                )
                yield pa.record_batch(
                    {"doc_id": chunk["doc_id"], "score": _sigmoid(margins)}
                )

        texts = documents.select(F.col("doc_id").cast("long"), "text")
        return texts.mapInArrow(score_batches, "doc_id long, score double")


def train_toxicity(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on the documents listed in ``labels`` (``doc_id``, ``toxic`` as 0 or 1).

    Null labels are ignored, and a document with conflicting labels counts as toxic. If there are
    no toxic examples, the model scores every text near 0. The result does not depend on row order
    or partitioning.
    """
    resolved_labels = labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("int")).alias("toxic")
    )
    examples = select_unique_texts(documents).join(
        broadcast_if_small(materialize(resolved_labels.dropna())), "doc_id"
    )
    total_chars, toxic_count = examples.agg(
        F.sum(F.length("text")), F.sum("toxic")
    ).first()
    if not toxic_count or not total_chars:
        return ToxicityModel(np.array([BIAS_FEATURE]), np.array([-20.0]))

    def fit_shard(shard: pa.Table) -> pa.Table:
        return _train_shard(shard, config)

    num_shards = math.ceil(total_chars / config.shard_chars)
    hashed_examples = examples.select(
        F.xxhash64("doc_id").alias("place"), "text", "toxic"
    )
    shard_weights = (
        hashed_examples.withColumn(
            "shard", F.pmod("place", F.lit(num_shards)).cast("int")
        )
        .repartitionById(num_shards, "shard")
        .groupBy("shard")
        .applyInArrow(fit_shard, "feature long, weight double")
    )
    mean_weights = shard_weights.groupBy("feature").agg(
        (F.sum("weight") / num_shards).alias("weight")
    )
    top_weights = mean_weights.orderBy(F.abs("weight").desc(), "feature").limit(
        config.max_weights
    )
    weight_table = top_weights.toArrow().sort_by("feature")
    return ToxicityModel(
        weight_table["feature"].to_numpy(), weight_table["weight"].to_numpy()
    )


def extract_text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature hashes of the texts, including duplicates, and their row indices."""
    normalized_texts = pc.replace_substring_regex(
        pc.utf8_lower(texts), UNICODE_SEPARATOR_PATTERN, " "
    )
    words = hash_words(normalized_texts, ASCII_SEPARATORS)
    features = [np.full(len(texts), BIAS_FEATURE)]
    row_indices = [np.arange(len(texts))]
    for offsets in NGRAM_OFFSETS:
        is_complete = words.following >= offsets[-1]
        features.append(words.sequences(offsets)[is_complete].view(np.int64))
        row_indices.append(words.row[is_complete])
    for stems, stem_row_indices in map(words.stems, STEM_BYTE_LENGTHS):
        features.append(stems.view(np.int64))
        row_indices.append(stem_row_indices)
    return np.concatenate(features), np.concatenate(row_indices)


class FtrlProximal:
    """Online logistic regression on sparse features with zero-based indices."""

    def __init__(self, feature_count: int, config: TrainingConfig):
        self._training = config
        self._l1 = config.l1
        self._pull = np.zeros(feature_count)
        self._squared_gradients = np.zeros(feature_count)

    def weights(self, feature_indices: np.ndarray | slice = slice(None)) -> np.ndarray:
        config = self._training
        z = self._pull[feature_indices]
        inverse_rate = (
            config.beta + np.sqrt(self._squared_gradients[feature_indices])
        ) / config.alpha
        return (z.clip(-self._l1, self._l1) - z) / (inverse_rate + config.l2)

    def begin_next_pass(self) -> None:
        """Grow the L1 penalty with the cumulative loss to prune weights due only to early errors."""
        self._l1 += self._training.l1

    def learn(
        self, feature_indices: np.ndarray, label: int, values: np.ndarray | float = 1.0
    ) -> None:
        weights = self.weights(feature_indices)
        squared_sums = self._squared_gradients[feature_indices]
        gradient = (_sigmoid((weights * values).sum()) - label) * values
        sigma = (
            np.sqrt(squared_sums + gradient**2) - np.sqrt(squared_sums)
        ) / self._training.alpha
        self._pull[feature_indices] += gradient - sigma * weights
        self._squared_gradients[feature_indices] = squared_sums + gradient**2


class _Vocabulary:
    """Lookup over sorted feature hashes. A prefilter on the low bits avoids most binary searches."""

    def __init__(self, features: np.ndarray):
        self._features = features
        self._sieve = np.zeros(PREFILTER_MASK + 1, bool)
        self._sieve[features & PREFILTER_MASK] = True

    def slots(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the vocabulary indices of each text's distinct features, and their row indices."""
        features, row_indices = extract_text_features(texts)
        is_candidate = self._sieve[features & PREFILTER_MASK]
        features, row_indices = _encode_repeated_features(
            features[is_candidate], row_indices[is_candidate]
        )
        feature_indices = np.searchsorted(self._features[:-1], features)
        is_match = self._features[feature_indices] == features
        return feature_indices[is_match], row_indices[is_match]


def _train_shard(shard: pa.Table, config: TrainingConfig) -> pa.Table:
    shard = shard.sort_by("place")
    text_chunks = [chunk["text"] for chunk in iter_text_chunks(shard.to_batches())]
    features = _find_frequent_features(text_chunks, config.min_texts)
    vocabulary, examples = _Vocabulary(features), []
    for chunk in text_chunks:
        feature_indices, row_indices = vocabulary.slots(chunk)
        examples += np.split(
            feature_indices.astype(np.int32),
            np.searchsorted(row_indices, np.arange(1, len(chunk))),
        )

    labelled_examples = list(zip(examples, shard["toxic"].to_pylist()))
    scales = _compute_abs_log_ratios(
        labelled_examples, len(features), config.prior_texts
    )
    scales[features == BIAS_FEATURE] = 1
    learner = FtrlProximal(len(features), config)
    for epoch in range(config.epochs):
        if epoch:
            learner.begin_next_pass()
        for feature_indices, label in labelled_examples:
            learner.learn(feature_indices, label, scales[feature_indices])
    # Quantise to multiples of 2**-16 so that shard weights sum exactly in any aggregation order.
    weights = np.round(learner.weights() * scales * 2**16) / 2**16
    return pa.table(
        {"feature": features[weights != 0], "weight": weights[weights != 0]}
    )


def _compute_abs_log_ratios(
    labelled_examples: list[tuple[np.ndarray, int]],
    feature_count: int,
    prior_texts: float,
) -> np.ndarray:
    """Return the absolute log ratio of each feature's smoothed toxic and non-toxic frequencies."""
    clean_counts, toxic_counts = counts = np.zeros((2, feature_count))
    for feature_indices, label in labelled_examples:
        (toxic_counts if label else clean_counts)[feature_indices] += 1
    toxic_share = (toxic_counts.sum() + 1) / (counts.sum() + 2)
    ratio = (toxic_counts / toxic_share + prior_texts) / (
        clean_counts / (1 - toxic_share) + prior_texts
    )
    return np.abs(np.log(ratio))


def _find_frequent_features(text_chunks: list[pa.Array], min_texts: int) -> np.ndarray:
    # A single growing buffer is returned to the OS when freed; many small arrays would not be.
    buffer = bytearray(np.full(min_texts, BIAS_FEATURE).tobytes())
    for chunk in text_chunks:
        buffer += _encode_repeated_features(*extract_text_features(chunk))[0].tobytes()
    features = np.frombuffer(buffer, np.int64)
    features.sort()
    shifted = features[min_texts - 1 :]
    is_frequent_run_end = shifted == features[: len(shifted)]
    is_frequent_run_end[:-1] &= shifted[:-1] != shifted[1:]
    return shifted[is_frequent_run_end]


def _encode_repeated_features(
    features: np.ndarray, row_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate features per row, adding a ``REPEATED_FEATURE_FLAG`` variant of any that repeat."""
    sort_order = np.argsort(row_indices, kind="stable")
    row_indices = row_indices[sort_order]
    features, is_first = sort_per_row(features[sort_order], row_indices)
    is_second = ~is_first & np.roll(is_first, 1)
    features[is_second] ^= REPEATED_FEATURE_FLAG
    keep_mask = is_first | is_second
    return features[keep_mask], row_indices[keep_mask]


def _sigmoid(margin):
    return 0.5 + 0.5 * np.tanh(margin / 2)
