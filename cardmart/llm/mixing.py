"""Mix sources to target weights by balanced sampling: the cube method (Deville and Tille, 2004).

A source upsampled 2.3 times contributes each document twice, and a third time with probability
0.3. Independent draws would miss the target because of the variance from a few long documents.
Instead, the inclusion probabilities follow a random walk that preserves both the expected word
count and the expected document count, and each step moves a probability to 0 or 1. This flight
phase runs in groups of bounded size. Documents left undecided are regrouped and the phase is
repeated until only a few remain per source. The landing phase resolves those by enumerating every
possible rounding.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardmart.llm.corpus import deduplicate_by_key, materialize
from cardmart.operators.joins import broadcast_if_small
from cardmart.operators.ordering import nulls_last, add_row_numbers
from cardmart.operators.reshape import union_all

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
GROUP_DOCUMENTS = 4096
LANDING_PHASE_DOCUMENTS = 10
LANDING_TOLERANCE = 1e-4
ROUNDING_EPSILON = 1e-9


def word_count(text: Column | str = "text") -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN))


def assign_cyclic_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to the sorted sources, nulls last."""
    numbered = add_row_numbers(
        documents.select("source").distinct(), "place", nulls_last("source")
    )
    weight = F.array(*map(F.lit, cycle))[
        ((F.col("place") - 1) % len(cycle)).cast("int")
    ]
    return numbered.select("source", weight.alias("weight"))


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_repeats: int = 3,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute how many whole ``copies`` of each document to include in the mix.

    The result also has ``doc_id``, ``source``, ``size``, and the ``source_size`` and ``target`` of
    the document's source. It depends on ``seed`` but not on the order or partitioning of the rows.

    Args:
        documents: A null source is treated as its own source. Documents of size 0 are never
            sampled. Documents with a null id are dropped, and duplicate ids are resolved by
            keeping the greatest text.
        weights: ``source`` and ``weight``. Sources without a positive weight are excluded.
        budget: The size of the mix, as a multiple of the total size of all documents.
        max_repeats: Caps each target at this multiple of its source's size. The excess is
            redistributed to the other sources.
        size: Token count per document; defaults to the word count of its text. Null counts as 0.
    """
    size = F.greatest(word_count() if size is None else size, F.lit(0)).cast("long")
    doc_sizes = materialize(
        deduplicate_by_key(documents).select("doc_id", "source", size.alias("size"))
    )
    sources = materialize(
        _allocate_source_targets(doc_sizes, weights, budget, max_repeats)
    )

    rate = F.least(F.try_divide("target", "source_size"), F.lit(max_repeats))
    rate = F.when(F.col("size") > 0, rate).otherwise(0.0)
    base_plan = _join_on_source(doc_sizes, broadcast_if_small(sources)).withColumns(
        {
            "copies": F.floor(rate + ROUNDING_EPSILON),
            "chance": rate - F.floor(rate + ROUNDING_EPSILON),
        }
    )
    max_source_docs = sources.agg(F.max("source_documents")).first()[0] or 0
    sampled = _draw_balanced_sample(
        base_plan.filter(F.col("chance") > ROUNDING_EPSILON), max_source_docs, seed
    )
    copies = F.col("copies") + F.coalesce("drawn", F.lit(0))
    return base_plan.join(
        sampled.withColumn("drawn", F.lit(1)), "doc_id", "left"
    ).select(
        "doc_id", "source", "size", "source_size", "target", copies.alias("copies")
    )


def apply_mix(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each document according to ``plan``, setting ``copy`` to its 1-based copy index."""
    documents = deduplicate_by_key(documents).drop("copy")
    selected = broadcast_if_small(
        materialize(plan.filter("copies > 0").select("doc_id", "copies"))
    )
    copy_index = F.explode(F.sequence(F.lit(1), selected["copies"])).alias("copy")
    joined = documents.join(selected, documents["doc_id"] == selected["doc_id"])
    return joined.select(documents["*"], copy_index)


def run_flight_phase(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Move all but ``LANDING_PHASE_DOCUMENTS`` probabilities to 0 or 1, preserving expectations.

    Any three documents have a direction that changes neither total size nor document count. Their
    probabilities move along it, forwards or backwards, until one reaches 0 or 1. All disjoint
    triples are updated at once. The last few documents are left for the landing phase.
    """
    probs, undecided = probs.copy(), np.arange(len(probs))
    while len(undecided) > LANDING_PHASE_DOCUMENTS:
        num_triples = (len(undecided) - LANDING_PHASE_DOCUMENTS + 2) // 3
        triples = undecided[: 3 * num_triples].reshape(num_triples, 3)
        direction = np.cross(sizes[triples], np.ones(3))
        direction[~direction.any(axis=1)] = (1, -1, 0)

        current = probs[triples]
        max_forward = _max_step_size(current, direction)
        max_backward = _max_step_size(current, -direction)
        step = np.where(
            rng.random(num_triples) * (max_forward + max_backward) < max_backward,
            max_forward,
            -max_backward,
        )
        updated = current + step[:, None] * direction
        probs[triples] = np.where(
            np.abs(updated - updated.round()) < ROUNDING_EPSILON,
            updated.round(),
            updated,
        )
        undecided = undecided[(probs[undecided] > 0) & (probs[undecided] < 1)]
    return probs


def run_landing_phase(
    probs: np.ndarray, sizes: np.ndarray, tolerance: float, rng: np.random.Generator
) -> np.ndarray:
    """Round the remaining fractional probabilities by sampling from the best-balanced roundings.

    Roundings are first filtered to a total size error of at most ``tolerance``, then to a document
    count error below one. If none meets a bound, those with the smallest error are kept.
    """
    undecided = np.flatnonzero((probs > 0) & (probs < 1))
    fractional_probs = probs[undecided]
    roundings = np.arange(2 ** len(undecided))[:, None] >> np.arange(len(undecided)) & 1
    for balancing_var, max_error in (sizes[undecided], tolerance), (
        np.ones(len(undecided)),
        1 - 1e-6,
    ):
        error = np.abs(((roundings - fractional_probs) * balancing_var).sum(axis=1))
        roundings = roundings[error <= max(error.min() + ROUNDING_EPSILON, max_error)]
    likelihoods = np.where(roundings, fractional_probs, 1 - fractional_probs).prod(
        axis=1
    )
    rounded = probs.copy()
    rounded[undecided] = roundings[
        rng.choice(len(roundings), p=likelihoods / likelihoods.sum())
    ]
    return rounded


def _max_step_size(probs: np.ndarray, direction: np.ndarray) -> np.ndarray:
    """Return each row's largest step along its direction before a probability reaches 0 or 1."""
    with np.errstate(divide="ignore"):
        return (np.where(direction > 0, 1 - probs, probs) / np.abs(direction)).min(
            axis=1
        )


def _draw_balanced_sample(
    undecided: DataFrame, max_source_docs: int, seed: int
) -> DataFrame:
    """Return the ``doc_id`` of each document sampled with inclusion probability ``chance``."""
    columns = ("doc_id", "source", "source_documents", "target", "size", "chance")
    undecided = undecided.select(*columns)
    sampled_ids = []
    docs_per_group = GROUP_DOCUMENTS
    while True:
        is_last = docs_per_group >= max_source_docs
        updated = materialize(
            _run_grouped_flight_phase(undecided, docs_per_group, is_last, seed)
        )
        sampled_ids.append(updated.filter("chance = 1").select("doc_id"))
        if is_last:
            return union_all(sampled_ids)
        undecided = updated.filter("chance > 0 AND chance < 1")
        docs_per_group *= GROUP_DOCUMENTS // LANDING_PHASE_DOCUMENTS


def _run_grouped_flight_phase(
    undecided: DataFrame, docs_per_group: int, is_last: bool, seed: int
) -> DataFrame:
    """Run the flight phase on each group, followed by the landing phase if ``is_last``.

    A group holds the undecided rows out of about ``docs_per_group`` documents from one source.
    """
    columns = undecided.columns

    def sample_group(group: pa.Table) -> pa.Table:
        # Sort so that documents of similar size share a triple, which also balances the size
        # distribution. The largest reach the landing phase together, since only they can offset
        # each other.
        group = group.sort_by([("size", "ascending"), ("lot", "ascending")])
        sizes = group["size"].to_numpy().astype(float)
        rng = np.random.default_rng(group["lot"][0].as_py() % 2**64)
        probs = run_flight_phase(group["chance"].to_numpy(), sizes, rng)
        if is_last:
            probs = run_landing_phase(
                probs, sizes, LANDING_TOLERANCE * group["target"][0].as_py(), rng
            )
        updated = group.drop_columns("chance").append_column("chance", pa.array(probs))
        return updated.select(columns).filter(probs > 0)

    doc_hash = F.xxhash64("doc_id", F.lit(seed), F.lit(docs_per_group))
    group_id = F.pmod(doc_hash, F.ceil(F.col("source_documents") / docs_per_group))
    schema = ", ".join(f"{name} {dtype}" for name, dtype in undecided.dtypes)
    bucketed = undecided.withColumns({"lot": doc_hash, "group": group_id})
    return bucketed.groupBy("source", "group").applyInArrow(sample_group, schema)


def _allocate_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, budget: float, max_repeats: int
) -> DataFrame:
    """Allocate the budget by weight, redistributing the excess until no new source hits its cap."""
    totals = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("source_documents")
    )
    weights = weights.groupBy("source").agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = materialize(_join_on_source(totals, weights))

    weight = F.greatest("weight", F.lit(0.0))
    cap = F.col("source_size") * float(max_repeats)
    scale = 0.0
    while True:
        is_capped = cap <= weight * scale
        remaining_budget = F.sum("source_size") * budget - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        next_scale = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if (
            next_scale is None
            or next_scale <= scale
            or math.isclose(next_scale, scale, rel_tol=1e-14)
        ):
            return sources.withColumn("target", F.least(cap, weight * scale)).drop(
                "weight"
            )
        scale = next_scale


def _join_on_source(rows: DataFrame, sources: DataFrame) -> DataFrame:
    sources = sources.withColumnRenamed("source", "listed")
    return rows.join(sources, F.col("source").eqNullSafe(F.col("listed")), "left").drop(
        "listed"
    )
