"""Merchant similarity based on customer overlap.

Implements an exact set-similarity join with prefix filtering (Xiao, Wang, Lin and Yu, 2008). Each
merchant's customers are sorted by how many merchants they buy from, ascending. Two similar
merchants must share customers within the prefixes of both lists, so candidate pairs are generated
only from prefixes. A customer who buys everywhere sorts last in every list and yields no pairs.

Small merchants are by far the most numerous, and a single shared customer is not selective for
them, so they are joined on pairs of customers. Larger merchants are joined only within size
buckets, and any remaining hot keys are split by a tiled join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardmart.network.patronage import get_customer_merchant_pairs
from cardmart.operators.joins import lookup_join, tiled_join
from cardmart.operators.ordering import add_row_numbers
from cardmart.sources.scratch import stage

# Extend prefixes beyond the minimum length so that a sixth of a candidate's required overlap must
# fall within them. This prunes coincidental matches between large merchants before verification.
PREFIX_EXTENSION_DIVISOR = 6
# Merchants with at most this many customers are small enough to enumerate their customer pairs.
MAX_SMALL_MERCHANT_SIZE = 24

PAIR_COLUMNS = ("small", "large", "small_size", "large_size")


def find_similar_merchants(
    transactions: DataFrame, min_jaccard_pct: int = 30, min_customers: int = 10
) -> DataFrame:
    """Return all merchant pairs whose customer sets meet the Jaccard threshold, with exact counts."""
    edges = get_customer_merchant_pairs(transactions)
    merchant_sizes = edges.groupBy("merchant_id").agg(F.count("*").alias("size"))
    eligible_edges = lookup_join(
        edges, merchant_sizes.filter(F.col("size") >= min_customers), "merchant_id"
    )
    customer_degrees = eligible_edges.groupBy("client_id").agg(
        F.count("*").alias("reach")
    )
    ranked = add_row_numbers(
        lookup_join(eligible_edges, customer_degrees, "client_id"),
        "rank",
        ["reach", "client_id"],
        ["merchant_id"],
    )
    # ``rest`` includes this customer and all later ones. Single-merchant customers cannot overlap.
    postings = stage(
        ranked.filter(F.col("reach") > 1).select(
            "client_id",
            "merchant_id",
            "size",
            (F.col("size") - F.col("rank") + 1).alias("rest"),
        )
    )
    # The smallest merchants may qualify with one shared customer, so they cannot be joined on two.
    use_pair_signatures = (F.col("size") <= MAX_SMALL_MERCHANT_SIZE) & (
        F.col("size") * min_jaccard_pct > 100
    )
    small_size = F.col("small_size")
    large_size = F.col("large_size")
    overlap = F.col("shared")
    verified_pairs = (
        _match_on_customer_pairs(
            postings.filter(F.col("size") <= MAX_SMALL_MERCHANT_SIZE),
            use_pair_signatures,
            min_jaccard_pct,
        )
        .union(
            _match_on_single_customers(postings, ~use_pair_signatures, min_jaccard_pct)
        )
        .filter(
            overlap >= _min_required_overlap(small_size + large_size, min_jaccard_pct)
        )
    )
    is_ordered_by_id = F.col("small") < F.col("large")
    return verified_pairs.select(
        F.least("small", "large").alias("merchant_a"),
        F.greatest("small", "large").alias("merchant_b"),
        F.when(is_ordered_by_id, small_size).otherwise(large_size).alias("customers_a"),
        F.when(is_ordered_by_id, large_size).otherwise(small_size).alias("customers_b"),
        overlap.alias("shared_customers"),
        (overlap / (small_size + large_size - overlap)).alias("jaccard"),
    )


def _match_on_customer_pairs(
    postings: DataFrame, large_side_filter: Column, min_jaccard_pct: int
) -> DataFrame:
    """Return pairs and their ``shared`` counts for merchants whose customers fit in one array."""
    size = F.col("size")
    sorted_entries = F.sort_array(
        F.collect_list(F.struct("rest", "client_id")), asc=False
    )
    merchants = stage(
        postings.groupBy("merchant_id", "size").agg(sorted_entries.alias("entries"))
    )

    def build_signatures(df: DataFrame, min_overlap: Column, side: str) -> DataFrame:
        prefix = F.filter("entries", lambda entry: entry["rest"] >= min_overlap - 1)[
            "client_id"
        ]
        return (
            df.select(
                "merchant_id",
                size,
                F.col("entries.client_id").alias("all"),
                prefix.alias("top"),
            )
            .select("*", F.posexplode("top").alias("place", "first"))
            .withColumn(
                "second",
                F.explode(F.slice("top", F.col("place") + 2, MAX_SMALL_MERCHANT_SIZE)),
            )
            .drop("top", "place")
            .toDF(side, f"{side}_size", f"{side}_customers", "first", "second")
        )

    small_signatures = build_signatures(
        merchants, _min_required_overlap(2 * size, min_jaccard_pct), "small"
    )
    large_signatures = build_signatures(
        merchants.filter(large_side_filter),
        F.ceil(size * min_jaccard_pct / 100),
        "large",
    )
    overlap = F.size(F.array_intersect("small_customers", "large_customers"))
    similar_pairs = tiled_join(
        small_signatures, large_signatures, ["first", "second"]
    ).filter(
        _is_ordered_pair()
        & (
            overlap
            >= _min_required_overlap(
                F.col("small_size") + F.col("large_size"), min_jaccard_pct
            )
        )
    )
    return similar_pairs.select(
        *PAIR_COLUMNS, overlap.cast("bigint").alias("shared")
    ).distinct()


def _match_on_single_customers(
    postings: DataFrame, large_side_filter: Column, min_jaccard_pct: int
) -> DataFrame:
    """Return candidate pairs and their ``shared`` customer counts for merchants of any size."""
    small_postings = postings.toDF("client_id", "small", "small_size", "small_rest")
    large_postings = postings.filter(large_side_filter).toDF(
        "client_id", "large", "large_size", "large_rest"
    )
    return (
        stage(
            _find_candidate_pairs(
                small_postings, large_postings, min_jaccard_pct
            ).select(*PAIR_COLUMNS)
        )
        .join(small_postings.select("small", "client_id"), "small")
        .join(large_postings.select("large", "client_id"), ["large", "client_id"])
        .groupBy(*PAIR_COLUMNS)
        .agg(F.count("*").alias("shared"))
    )


def _is_ordered_pair() -> Column:
    return F.array("small_size", "small") < F.array("large_size", "large")


def _size_bucket(size: Column) -> Column:
    return F.length(F.bin(size))


def _find_candidate_pairs(
    small_postings: DataFrame, large_postings: DataFrame, min_jaccard_pct: int
) -> DataFrame:
    """Return the merchant pairs that pass the prefix, size and positional filters."""
    small_size = F.col("small_size")
    large_size = F.col("large_size")
    # Based on the minimum overlap needed with any larger and any smaller merchant, respectively.
    small_suffix_length = _suffix_length(
        _min_required_overlap(2 * small_size, min_jaccard_pct)
    )
    large_suffix_length = _suffix_length(F.ceil(large_size * min_jaccard_pct / 100))

    size_buckets = F.sequence(
        _size_bucket(F.ceil(large_size * min_jaccard_pct / 100)),
        _size_bucket(large_size),
    )
    small_postings = small_postings.filter(F.col("small_rest") > small_suffix_length)
    large_postings = large_postings.filter(F.col("large_rest") > large_suffix_length)
    prefix_matches = tiled_join(
        small_postings.withColumn("band", _size_bucket(small_size)),
        large_postings.withColumn("band", F.explode(size_buckets)),
        ["client_id", "band"],
    ).filter(_is_ordered_pair() & (small_size * 100 >= large_size * min_jaccard_pct))
    # Any other shared customers must follow the last prefix match and lie in one of the suffixes.
    remaining_after_last_match = F.least(F.min("small_rest"), F.min("large_rest")) - 1
    overlap_upper_bound = F.count("*") + F.least(
        remaining_after_last_match, F.greatest(small_suffix_length, large_suffix_length)
    )
    matches_by_pair = prefix_matches.groupBy("small", "large", small_size, large_size)
    pair_bounds = matches_by_pair.agg(overlap_upper_bound.alias("at_most"))
    return pair_bounds.filter(
        F.col("at_most")
        >= _min_required_overlap(small_size + large_size, min_jaccard_pct)
    )


def _min_required_overlap(combined_size: Column, min_jaccard_pct: int) -> Column:
    return F.ceil(combined_size * min_jaccard_pct / (100 + min_jaccard_pct))


def _suffix_length(min_overlap: Column) -> Column:
    """Return the number of trailing customers that prefix filtering can skip."""
    return min_overlap - 1 - F.floor(min_overlap / PREFIX_EXTENSION_DIVISOR)
