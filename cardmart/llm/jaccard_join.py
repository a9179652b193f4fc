"""Exact Jaccard self-join on word shingles, using the size-aware method (Deng, Tao and Li, 2018).

With shingles ordered by ascending frequency, two similar sets must share two shingles in their
prefixes (prefix filtering). Small sets are joined on the two-shingle subsets of their prefixes,
which are far more selective than single shingles. Large sets have too many subsets, so they scan
the posting lists of their shingles instead. The size boundary between small and large is chosen to
minimize the estimated cost on the input data. Every candidate pair is verified on the full sets.

Shingles are compared by 64-bit hash. Identical sets are deduplicated before the join and
represented by their minimum id.
"""

import logging
import math
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardmart.llm.components import components
from cardmart.llm.corpus import materialize_narrow, select_unique_texts
from cardmart.llm.shingle_sets import ShingleSets
from cardmart.operators.evaluation import with_columns_once
from cardmart.operators.joins import broadcast_if_small

log = logging.getLogger(__name__)

PREFIX_OVERLAP = 2
# Cost of shuffling one subset, relative to scanning one posting list entry.
SUBSET_COST = 20
SIZE_BUCKET_RATIO = 1.25
# A posting list with more entries than this may be a dense cluster of near-duplicates.
DENSE_CLUSTER_THRESHOLD = 16
SHARD_ENTRIES = 500

ENTRY_COLUMNS = ("set_id", "size", "remaining", "component_id")


class SimilarPairs(NamedTuple):
    """Join result, with pairs reported per distinct shingle set rather than per document.

    Attributes:
        members: ``doc_id``, ``n_shingles`` and ``set_id``, the minimum id with the same set.
        links: ``source`` and ``target``, two set ids in ascending order, and their ``similarity``.
    """

    members: DataFrame
    links: DataFrame


def find_similar_pairs(
    documents: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    size_boundary: int | None = None,
) -> SimilarPairs:
    """Find all pairs of distinct shingle sets with Jaccard similarity of at least ``threshold``.

    Text is tokenized on ASCII whitespace, with A-Z lowercased. A text shorter than ``width`` words
    forms a single shingle, and null or blank text matches nothing. Documents with a null id are
    dropped, and duplicate ids keep the maximum text. ``size_boundary`` is the maximum size of a
    small set. It defaults to a cost-based choice and does not affect the result.
    """
    sets = ShingleSets(select_unique_texts(documents), width)
    join = _JaccardJoin(sets, threshold)
    return SimilarPairs(sets.members, join.links(join.prefixes, size_boundary))


def find_near_duplicate_groups(
    documents: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    size_boundary: int | None = None,
) -> DataFrame:
    """Group near-duplicate documents into connected components of similar pairs.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the minimum id in the component. See
    ``find_similar_pairs`` for the arguments and the handling of null, blank and duplicate rows.

    A dense cluster of near-duplicates has a quadratic number of edges, but only a few are needed to
    connect it. Each cluster's members are therefore linked to its most typical member first, and
    the join then skips pairs that are already connected.
    """
    sets = ShingleSets(select_unique_texts(documents), width)
    join = _JaccardJoin(sets, threshold)
    seed_edges = materialize_narrow(join.crowd_ties())
    prefixes = _add_component_id(
        join.prefixes.drop("component_id"), components(seed_edges)
    )
    edges = materialize_narrow(join.links(prefixes, size_boundary))
    grouped = _add_component_id(sets.members, components(seed_edges.union(edges)))
    return grouped.select("doc_id", "n_shingles", "component_id")


def choose_size_boundary(costs: list[tuple[int, float, float]]) -> int:
    """Return the maximum size to treat as small, given (size, subset cost, scan cost) tuples."""
    best_saving = saving = size_boundary = 0
    for size, subset_cost, scan_cost in sorted(costs):
        saving += scan_cost - subset_cost
        if saving > best_saving:
            best_saving, size_boundary = saving, size
    return size_boundary


class _JaccardJoin:
    """Prefix filtering, candidate generation and verification for one self-join.

    Attributes:
        prefixes: One row per ``shingle`` in a set's prefix, excluding shingles unique to that set.
            ``remaining`` is the number of the set's shingles from this position onward. Sets with
            the same ``component_id`` do not need to be compared.
    """

    def __init__(self, sets: ShingleSets, threshold: float):
        if not 0 < threshold <= 1:
            raise ValueError(
                f"The threshold must be above 0 and at most 1, not {threshold}."
            )
        self._threshold = Fraction(threshold).limit_denominator(10**6)
        self._sets = sets.contenders(self._threshold)
        self.prefixes = materialize_narrow(self._prefixes()).withColumn(
            "component_id", F.col("set_id")
        )

    def crowd_ties(self) -> DataFrame:
        """Return at most one verified edge per set, to the most typical set in its dense lists."""
        rank_key = F.struct("typicality", "set_id")
        list_stats = self.prefixes.groupBy("shingle").agg(
            F.max(rank_key).alias("leader"), F.count("*").alias("entries")
        )
        leaders = materialize_narrow(
            list_stats.filter(F.col("entries") > DENSE_CLUSTER_THRESHOLD).drop(
                "entries"
            )
        )
        candidates = (
            self.prefixes.join(broadcast_if_small(leaders), "shingle")
            .groupBy(F.col("set_id").alias("source"))
            .agg(F.max("leader")["set_id"].alias("target"))
        )
        return self._verified(candidates.filter("source != target"))

    def links(self, prefixes: DataFrame, size_boundary: int | None) -> DataFrame:
        entries = materialize_narrow(
            _add_posting_list_stats(prefixes.withColumnRenamed("shingle", "key"))
        )
        if size_boundary is None:
            size_boundary = self._choose_boundary(entries)
        # The subset join would miss sets small enough to match on a single shared shingle.
        needs_overlap = ~self._reaches(F.lit(PREFIX_OVERLAP - 1), F.col("size"))
        entries = entries.withColumn(
            "is_small", (F.col("size") <= size_boundary) & needs_overlap
        )

        subsets = _add_posting_list_stats(
            materialize_narrow(_generate_subset_entries(entries.filter("is_small")))
        )
        subset_matches = self._meetings(subsets, is_scanning=F.lit(True))
        scan_matches = self._meetings(entries, is_scanning=~F.col("is_small"))
        candidates = (
            subset_matches.withColumn("common", F.lit(PREFIX_OVERLAP))
            .union(scan_matches.withColumn("common", F.lit(1)))
            .groupBy("source", "target", "sizes")
            .agg(F.sum("common").alias("common"))
        )
        overlap = F.col("common")
        has_min_overlap = (overlap >= PREFIX_OVERLAP) | self._reaches(
            overlap, F.col("sizes") - overlap
        )
        return self._verified(candidates.filter(has_min_overlap))

    def _reaches(self, intersection: Column, union: Column) -> Column:
        return (
            intersection * self._threshold.denominator
            >= union * self._threshold.numerator
        )

    def _prefixes(self) -> DataFrame:
        size = F.size("shingles").cast("long").alias("size")
        exploded = self._sets.select(
            "set_id", size, F.explode("shingles").alias("shingle")
        )
        frequencies = materialize_narrow(
            exploded.groupBy("shingle").count().filter("count > 1")
        )
        set_window = Window.partitionBy("set_id")
        rank_window = set_window.orderBy(F.desc("count"), F.desc("shingle"))
        full_window = rank_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        ranked = exploded.join(frequencies, "shingle").select(
            "shingle",
            "set_id",
            "size",
            F.row_number().over(rank_window).cast("long").alias("remaining"),
            (F.sum(F.log("count")).over(full_window) / F.col("size"))
            .cast("float")
            .alias("typicality"),
        )
        size = F.col("size")
        remaining = F.col("remaining")
        return (
            ranked.filter(self._reaches(remaining + (PREFIX_OVERLAP - 1), size))
            .withColumn("shared", F.max("remaining").over(set_window))
            .filter(self._reaches(F.col("shared"), size))
            .drop("shared")
        )

    def _choose_boundary(self, entries: DataFrame) -> int:
        set_costs = entries.groupBy("set_id", "size").agg(
            (F.count("*") * (F.count("*") - 1) / 2).alias("subsets"),
            F.sum("rivals").alias("scanned"),
        )
        # Sizes are bucketed geometrically, so at most about a hundred rows are collected.
        costs = set_costs.groupBy(
            F.floor(F.log("size") / math.log(SIZE_BUCKET_RATIO))
        ).agg(F.max("size"), F.sum("subsets") * SUBSET_COST, F.sum("scanned"))
        size_boundary = choose_size_boundary([row[1:] for row in costs.collect()])
        log.info("Sets of up to %d shingles are joined by their subsets", size_boundary)
        return size_boundary

    def _meetings(self, entries: DataFrame, is_scanning: Column) -> DataFrame:
        """Return one row per ``key`` shared by a candidate pair with at least one scanning set.

        Only entries outside a posting list's largest component probe the list, so pairs within that
        component are never generated. Long lists are sharded to limit skew, and each probe entry is
        replicated to every shard.
        """
        entry = F.struct(*ENTRY_COLUMNS, "is_outsider")
        n_shards = F.ceil(F.col("entries") / SHARD_ENTRIES)
        # Scanning sets get a separate join key, so non-scanning sets can probe only those.
        indexed = entries.select(
            "key",
            F.pmod(F.xxhash64("set_id"), n_shards).alias("shard"),
            is_scanning.alias("side"),
            entry.alias("b"),
        )
        sides = F.when(is_scanning, F.lit([True, False])).otherwise(F.lit([True]))
        probes = (
            entries.filter("is_outsider")
            .withColumn("side", F.explode(sides))
            .select(
                "key",
                F.explode(F.sequence(F.lit(0), n_shards - 1)).alias("shard"),
                "side",
                entry.alias("a"),
            )
        )

        a, b = F.col("a"), F.col("b")
        total_size = a["size"] + b["size"]
        max_overlap = F.least(
            F.least(a["remaining"], b["remaining"]) + (PREFIX_OVERLAP - 1),
            a["size"],
            b["size"],
        )
        return (
            probes.join(indexed, ["key", "shard", "side"])
            .filter(a["component_id"] != b["component_id"])
            .filter(~b["is_outsider"] | (a["set_id"] < b["set_id"]))
            .filter(self._reaches(max_overlap, total_size - max_overlap))
            .select(
                F.least(a["set_id"], b["set_id"]).alias("source"),
                F.greatest(a["set_id"], b["set_id"]).alias("target"),
                total_size.alias("sizes"),
            )
        )

    def _verified(self, pairs: DataFrame) -> DataFrame:
        overlap = F.size(F.array_intersect("ours", "theirs")).cast("long")
        union_size = F.size("ours") + F.size("theirs") - F.col("common")
        return (
            pairs.select("source", "target")
            .join(self._sets.toDF("source", "ours"), "source")
            .join(self._sets.toDF("target", "theirs"), "target")
            .transform(with_columns_once, {"common": overlap})
            .filter(self._reaches(F.col("common"), union_size))
            .select(
                "source", "target", (F.col("common") / union_size).alias("similarity")
            )
        )


def _add_posting_list_stats(entries: DataFrame) -> DataFrame:
    """Add posting list statistics by ``key``, keeping only lists that span multiple components.

    ``is_outsider`` is true for entries outside their list's largest component. ``rivals`` is the
    number of entries that an entry must be compared with.
    """
    component_counts = entries.groupBy("key", "component_id").count()
    list_stats = component_counts.groupBy("key").agg(
        F.sum("count").alias("entries"),
        F.max(F.struct("count", "component_id")).alias("largest"),
    )
    multi_component_lists = materialize_narrow(
        list_stats.filter("entries > largest.count")
    )
    is_outsider = F.col("component_id") != F.col("largest.component_id")
    n_comparisons = F.col("entries") - F.when(is_outsider, 1).otherwise(
        F.col("largest.count")
    )
    return entries.join(multi_component_lists, "key").select(
        "key",
        *ENTRY_COLUMNS,
        "entries",
        is_outsider.alias("is_outsider"),
        n_comparisons.alias("rivals"),
    )


def _generate_subset_entries(entries: DataFrame) -> DataFrame:
    """Return one entry per two-shingle subset of a set's prefix, at the later one's position."""
    earlier = entries.selectExpr(
        "set_id", "key AS earlier_key", "remaining AS earlier_remaining"
    )
    pairs = entries.join(earlier, "set_id").filter("earlier_remaining > remaining")
    key = F.xxhash64("earlier_key", "key").alias("key")
    return pairs.select(key, *ENTRY_COLUMNS)


def _add_component_id(rows: DataFrame, labels: DataFrame) -> DataFrame:
    labelled = rows.join(
        broadcast_if_small(labels.toDF("set_id", "component_id")), "set_id", "left"
    )
    return labelled.withColumn("component_id", F.coalesce("component_id", "set_id"))
