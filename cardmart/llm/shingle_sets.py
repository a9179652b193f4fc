"""Word shingle sets for documents, with pruning to near-duplicate candidates."""

from collections.abc import Callable, Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmart.llm.corpus import materialize, materialize_narrow
from cardmart.llm.word_hashes import (
    distinct_per_row,
    hash_words,
    splitmix64_mix,
    iter_text_chunks,
)
from cardmart.operators.joins import broadcast_if_small


class _ShingleSetBatch(NamedTuple):
    """Shingle sets for a batch of documents. Row i is ``shingles[offsets[i]:offsets[i + 1]]``."""

    doc_ids: pa.Array
    shingles: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def digests(self, salt: int = 0) -> np.ndarray:
        prefix_sums = np.append(
            np.uint64(0), np.cumsum(splitmix64_mix(self.shingles + np.uint64(salt)))
        )
        return np.diff(prefix_sums[self.offsets]).view(np.int64)


class ShingleSets:
    """The distinct ``width``-word shingles of each text. A shorter text yields a single shingle.

    Rehashing a text is cheaper than storing its shingles, so each step recomputes them.

    Attributes:
        members: ``doc_id``, ``n_shingles`` and ``set_id``, the lowest ``doc_id`` with an identical
            shingle set. A document with no words uses its own id as ``set_id``.
    """

    def __init__(self, texts: DataFrame, width: int):
        self._texts, self._width = texts, width
        fingerprint_columns = ["n_shingles", "digest", "check"]
        fingerprints = materialize(
            self._map(
                texts,
                "doc_id long, n_shingles long, digest long, check long",
                lambda batch: [
                    batch.doc_ids,
                    batch.sizes,
                    batch.digests(),
                    batch.digests(salt=1),
                ],
            )
        )
        self._distinct = materialize_narrow(
            fingerprints.filter("n_shingles > 0")
            .groupBy(fingerprint_columns)
            .agg(F.min("doc_id").alias("set_id"))
        )
        self.members = fingerprints.join(
            broadcast_if_small(self._distinct), fingerprint_columns, "left"
        ).select("doc_id", "n_shingles", F.coalesce("set_id", "doc_id").alias("set_id"))

    def contenders(self, threshold: Fraction) -> DataFrame:
        """Return ``set_id`` and ``shingles`` of each distinct set that is a near-duplicate candidate.

        A set cannot reach ``threshold`` similarity with another if more than 1 - ``threshold`` of
        its shingles are unique to it. Sampling twice that fraction of the hash range is enough to
        rule out a typical text. Sets that cannot be ruled out are kept, so there are no false
        negatives.
        """
        max_sampled_hash = np.uint64(int(min(2 * (1 - threshold), 1) * (2**64 - 1)))

        def sample_shingles(batch: _ShingleSetBatch) -> list:
            is_sampled = batch.shingles <= max_sampled_hash
            return [
                batch.shingles[is_sampled].view(np.int64),
                batch.digests().repeat(batch.sizes)[is_sampled],
            ]

        unique_shingle_counts = (
            self._map(self._texts, "shingle long, owner long", sample_shingles)
            .groupBy("shingle")
            .agg(F.min("owner").alias("digest"), F.max("owner").alias("other"))
            .filter("digest = other")
            .groupBy("digest")
            .agg(F.count("*").alias("private"))
        )
        set_size = F.col("n_shingles")
        max_overlap = set_size - F.coalesce("private", F.lit(0))
        candidate_ids = materialize_narrow(
            self._distinct.join(unique_shingle_counts, "digest", "left")
            .filter(
                max_overlap * threshold.denominator >= set_size * threshold.numerator
            )
            .select(F.col("set_id").alias("doc_id"))
        )

        def to_shingle_arrays(batch: _ShingleSetBatch) -> list:
            return [
                batch.doc_ids,
                pa.ListArray.from_arrays(batch.offsets, batch.shingles.view(np.int64)),
            ]

        candidate_texts = self._texts.join(
            broadcast_if_small(candidate_ids), "doc_id", "left_semi"
        )
        return materialize(
            self._map(
                candidate_texts, "set_id long, shingles array<long>", to_shingle_arrays
            )
        )

    def _map(
        self,
        texts: DataFrame,
        schema: str,
        build_columns: Callable[[_ShingleSetBatch], list],
    ) -> DataFrame:
        width = self._width
        column_names = [field.split()[0] for field in schema.split(",")]

        def shingle_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in iter_text_chunks(batches):
                yield pa.record_batch(
                    build_columns(_build_shingle_sets(chunk, width)), names=column_names
                )

        return texts.mapInArrow(shingle_batches, schema)


def _build_shingle_sets(chunk: pa.RecordBatch, width: int) -> _ShingleSetBatch:
    words = hash_words(chunk["text"])
    is_first_word = np.diff(words.row, prepend=-1) > 0
    is_shingle_start = is_first_word | (words.following >= width - 1)
    shingles, row_indices = distinct_per_row(
        words.sequences(range(width))[is_shingle_start], words.row[is_shingle_start]
    )
    return _ShingleSetBatch(
        chunk["doc_id"],
        shingles,
        np.searchsorted(row_indices, np.arange(len(chunk) + 1)),
    )
