"""Link analysis of customers connected by a shared household or a borrowed card.

All members of a household are linked to each other, but those pairs are never materialised because
millions of customers can share a placeholder address. Each household is instead identified by its
lowest customer ID.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardmart.operators.graph import (
    symmetrize_edges,
    connected_components,
    find_nearest_sources,
)
from cardmart.operators.joins import lookup_join
from cardmart.operators.reshape import union_all
from cardmart.sources.scratch import stage


def assign_households(customers: DataFrame) -> DataFrame:
    """Map each ``customer_id`` to its ``home`` and ``home_size``, or nulls if it is not shared."""
    address_cols = ["address", "latitude", "longitude"]
    normalised_address = F.nullif(F.lower("address"), F.lit("")).alias("address")
    customer_addresses = stage(
        customers.select("customer_id", normalised_address, "latitude", "longitude")
    )
    households = customer_addresses.groupBy(*address_cols).agg(
        F.min("customer_id").alias("home"), F.count("*").alias("home_size")
    )
    return stage(
        lookup_join(
            customer_addresses,
            households.filter(F.col("home_size") > 1),
            address_cols,
            "left",
        ).drop(*address_cols)
    )


def build_card_links(
    transactions: DataFrame, cards: DataFrame, customer_households: DataFrame
) -> DataFrame:
    """Build edges between customers in different households where one used the other's card.

    Each edge appears in both directions, with columns ``source``, ``target`` and ``target_home``.
    """
    card_users = transactions.select(
        "card_id", F.col("client_id").alias("source")
    ).distinct()
    card_owners = cards.select("card_id", F.col("client_id").alias("target")).distinct()
    borrower_edges = stage(
        lookup_join(card_users, card_owners, "card_id").filter(
            F.col("source") != F.col("target")
        )
    )
    household_lookup = customer_households.select("customer_id", "home")
    return stage(
        symmetrize_edges(borrower_edges)
        .distinct()
        .join(household_lookup.toDF("source", "source_home"), "source")
        .join(household_lookup.toDF("target", "target_home"), "target")
        .filter(~(F.col("source_home") == F.col("target_home")).eqNullSafe(True))
        .drop("source_home")
    )


def linked_customer_groups(
    transactions: DataFrame, customers: DataFrame, cards: DataFrame
) -> DataFrame:
    """Return each customer's connected component, its size and their number of direct links."""
    customer_households = assign_households(customers)
    card_edges = build_card_links(transactions, cards, customer_households)
    household_edges = (
        customer_households.dropna()
        .select("customer_id", "home")
        .toDF("source", "target")
    )
    components = connected_components(union_all([card_edges, household_edges])).toDF(
        "customer_id", "component"
    )
    groups = components.groupBy("component").agg(
        F.min("customer_id").alias("group_id"), F.count("*").alias("group_size")
    )
    link_counts = card_edges.groupBy(F.col("source").alias("customer_id")).count()
    return (
        customer_households.join(
            lookup_join(components, groups, "component"), "customer_id", "left"
        )
        .join(link_counts, "customer_id", "left")
        .fillna({"group_size": 1, "home_size": 1, "count": 0})
        .select(
            "customer_id",
            F.coalesce("group_id", "customer_id").alias("group_id"),
            "group_size",
            (F.col("home_size") - 1 + F.col("count")).alias("link_count"),
        )
    )


def dark_web_distance(
    transactions: DataFrame, customers: DataFrame, cards: DataFrame
) -> DataFrame:
    """Return the nearest leaked-card owner and the hop count for each reachable customer.

    Households are also nodes in the search. A hop that reaches a customer reaches their household
    too, and the next hop expands to all of its members.
    """
    customer_households = assign_households(customers)
    card_edges = build_card_links(transactions, cards, customer_households).select(
        _customer_node("source").alias("source"),
        _explode_customer_and_household("target", "target_home").alias("target"),
    )
    household_edges = (
        customer_households.dropna()
        .select(_household_node("home"), _customer_node("customer_id"))
        .toDF("source", "target")
    )
    leaked_card_owners = cards.filter("card_on_dark_web").select(
        F.col("client_id").alias("customer_id")
    )
    source_nodes = customer_households.join(
        leaked_card_owners.distinct(), "customer_id"
    ).select(
        _explode_customer_and_household("customer_id", "home").alias("node"),
        F.col("customer_id").alias("origin"),
    )
    return (
        find_nearest_sources(card_edges.union(household_edges), stage(source_nodes))
        .filter(~F.col("node.is_home"))
        .select(
            F.col("node.id").alias("customer_id"),
            "hops",
            F.col("origin").alias("nearest_source_id"),
        )
    )


def _customer_node(id_col: str) -> Column:
    return F.struct(F.col(id_col).alias("id"), F.lit(False).alias("is_home"))


def _household_node(id_col: str) -> Column:
    return F.struct(F.col(id_col).alias("id"), F.lit(True).alias("is_home"))


def _explode_customer_and_household(customer_col: str, household_col: str) -> Column:
    """Emit one row for the customer node and, if the household is shared, one for its node."""
    customer_only = F.array(_customer_node(customer_col))
    return F.explode(
        F.when(F.isnull(household_col), customer_only).otherwise(
            F.array_append(customer_only, _household_node(household_col))
        )
    )
