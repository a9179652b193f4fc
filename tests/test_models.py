"""Evaluate the models on held-out data and test them on degenerate input."""

import collections
import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cardmart import tables
from cardmart.models import credit_limits, jobs
from cardmart.models.segments import reseed_empty_clusters
from cardmart.network.jobs import merchant_communities
from cardmart.sources.warehouse import Warehouse
from tests.builders import make_edge_case_tables, card, payment, text_row, write_sources
from tests.comparison import fetch_sql_rows
from tests.plans import rows_moved

CUTOFF = dt.datetime.combine(jobs.DEFAULT_CUTOFF, dt.time())


def area_under_roc(scores: dict[int, float], source_dir) -> float:
    labels = dict(fetch_sql_rows("FROM fraud_verdicts", source_dir))
    labeled_pdf = pd.DataFrame({"score": scores, "fraud": labels}).dropna()
    fraud_ranks = labeled_pdf.score.rank()[labeled_pdf.fraud.astype(bool)]
    return (fraud_ranks.mean() - (len(fraud_ranks) + 1) / 2) / (
        len(labeled_pdf) - len(fraud_ranks)
    )


def test_fraud_scores_meet_auc_threshold_on_holdout(spark, source_dir):
    scores = dict(jobs.fraud_scores(spark, source_dir).drop("ts").collect())
    holdout_rows = fetch_sql_rows(
        f"FROM dedup_transactions WHERE ts >= '{CUTOFF}'", source_dir
    )
    assert scores.keys() == {row.transaction_id for row in holdout_rows}
    assert all(0 <= score <= 1 for score in scores.values())
    assert area_under_roc(scores, source_dir) >= 0.8


def test_fraud_scoring_materializes_all_payments_only_once(spark, source_dir):
    ((payment_count,),) = fetch_sql_rows(
        "SELECT count(*) AS n FROM dedup_transactions", source_dir
    )
    with rows_moved(spark) as metrics:
        jobs.fraud_scores(spark, source_dir)
    assert payment_count < metrics["wrote"] < 1.75 * payment_count


def test_fraud_scores_have_no_leakage_from_future_payments_or_labels(spark, tmp_path):
    def make_labels(reviewed_at, is_fraud):
        return [
            {
                "transaction_id": f" {id}",
                "reviewed_at": reviewed_at,
                "is_fraud": is_fraud(id),
            }
            for id in range(1, 6001)
        ]

    def compute_scores(dir_name, **sources):
        scored_df = jobs.fraud_scores(
            spark, write_sources(tmp_path / dir_name, **sources)
        )
        return dict(scored_df.where("transaction_id <= 6000").drop("ts").collect())

    history = make_edge_case_tables(seed=6)["raw_transactions"]
    train_labels = make_labels(CUTOFF - dt.timedelta(seconds=1), lambda id: id % 3 == 0)
    future_payments = [
        payment(id, "2030-01-01", "$9,000", card_id=1) for id in range(7000, 7500)
    ]
    baseline_scores = compute_scores(
        "plain", raw_transactions=history, fraud_labels=train_labels
    )
    assert len(set(baseline_scores.values())) > 10
    future_sources = {
        "raw_transactions": future_payments + history,
        "fraud_labels": train_labels + make_labels(CUTOFF, bool),
    }
    assert compute_scores("hindsight", **future_sources) == pytest.approx(
        baseline_scores, abs=1e-9
    )


def test_fraud_scores_are_constant_without_both_classes(spark, tmp_path):
    rows = [
        payment(1),
        payment(2, "2024-06-01"),
        payment(3, "2025-01-01", None, card_id=None),
    ]
    label = {
        "transaction_id": "1",
        "reviewed_at": dt.datetime(2024, 2, 1),
        "is_fraud": True,
    }
    input_dir = write_sources(tmp_path, raw_transactions=rows, fraud_labels=[label])
    assert dict(jobs.fraud_scores(spark, input_dir).drop("ts").collect()) == {
        2: 0.5,
        3: 0.5,
    }


def test_anomaly_scores_detect_fraud_and_flag_top_one_percent(spark, source_dir):
    rows = jobs.transaction_anomaly_scores(spark, source_dir).collect()
    assert len(rows) == len(fetch_sql_rows("FROM dedup_transactions", source_dir))
    assert all(math.isfinite(row.anomaly_score) for row in rows)
    rows.sort(key=lambda row: (-row.anomaly_score, row.transaction_id))
    assert [row.is_flagged for row in rows] == [
        i < len(rows) / 100 for i in range(len(rows))
    ]
    assert area_under_roc({row[0]: row[1] for row in rows}, source_dir) >= 0.75


def test_anomalous_payments_score_highest_and_ties_break_by_lowest_id(spark, tmp_path):
    normal_payments = [payment(id, client_id=id, card_id=id) for id in range(1, 300)]
    night_payment = payment(
        500, "2024-01-10 03:00", "$9,000", client_id=500, card_id=500, errors="Late"
    )
    anomalies = [night_payment, text_row(id=501)]

    def compute_scores(dir_name, rows):
        input_dir = write_sources(tmp_path / dir_name, raw_transactions=rows)
        return sorted(jobs.transaction_anomaly_scores(spark, input_dir).collect())

    baseline_scores = compute_scores(
        "once", [*normal_payments, *anomalies, payment(None)]
    )
    assert len(baseline_scores) == 301
    assert [row.transaction_id for row in baseline_scores if row.is_flagged] == [
        1,
        2,
        500,
        501,
    ]
    assert (
        compute_scores("repeated", anomalies * 200 + normal_payments) == baseline_scores
    )


def test_segments_are_compact_and_converged(spark, source_dir):
    customers_pdf = jobs.customer_segments(spark, source_dir).toPandas()
    features = np.log(customers_pdf[["purchase_count", "mean_amount"]]).join(
        customers_pdf.online_share
    )
    features = (features - features.mean()) / features.std()
    centroids = features.groupby(customers_pdf.segment).mean()
    sq_distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[
        np.arange(len(features)), customers_pdf.segment
    ]

    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (assigned_sq_distances == sq_distances.min(axis=1)).mean() >= 0.95
    assert assigned_sq_distances.sum() <= 0.6 * (features.to_numpy() ** 2).sum()


@pytest.mark.parametrize("kinds", [1, 3, 5])
def test_each_distinct_customer_profile_gets_a_segment(spark, tmp_path, kinds):
    amounts = [1] * 200 + list(range(1, kinds + 1))
    input_dir = write_sources(
        tmp_path,
        raw_transactions=[
            payment(i, amount=amount, client_id=i) for i, amount in enumerate(amounts)
        ],
        raw_users=[text_row(id=i) for i in range(len(amounts))],
    )
    segments = {
        row.segment for row in jobs.customer_segments(spark, input_dir).collect()
    }
    assert segments == set(range(kinds))


def test_empty_cluster_is_reseeded_from_farthest_point(spark):
    points_df = spark.createDataFrame(
        [([x],) for x in (0.0, 0.0, 1.0, 4.0, 9.0)], "point array<double>"
    )
    assert reseed_empty_clusters(points_df, [[0.5], [0.5], [100.0]], 3) == [
        [0.5],
        [9.0],
        [4.0],
    ]


def get_visited_merchants(input_dir) -> tuple[dict, dict]:
    train_visits = collections.defaultdict(set)
    test_visits = collections.defaultdict(set)
    for row in fetch_sql_rows("FROM dedup_transactions WHERE amount > 0", input_dir):
        if row.ts and row.client_id is not None and row.merchant_id is not None:
            (train_visits if row.ts < CUTOFF else test_visits)[row.client_id].add(
                row.merchant_id
            )
    return train_visits, test_visits


def collect_validated_recommendations(
    spark, input_dir, train_visits
) -> dict[int, set[int]]:
    rows_by_client = collections.defaultdict(list)
    for row in (
        jobs.merchant_recommendations(spark, input_dir).orderBy("position").collect()
    ):
        rows_by_client[row.client_id].append(row)
    merchants = set().union(*train_visits.values())
    assert rows_by_client.keys() <= train_visits.keys()
    for client, visited in train_visits.items():
        rows, expected_count = rows_by_client[client], min(10, len(merchants - visited))
        assert [row.position for row in rows] == list(range(1, expected_count + 1))
        assert (
            len({row.merchant_id for row in rows} & (merchants - visited))
            == expected_count
        )
        assert [row.score for row in rows] == sorted(
            (row.score for row in rows), reverse=True
        )
    return {
        client: {row.merchant_id for row in rows}
        for client, rows in rows_by_client.items()
    }


def test_recommendations_outperform_popularity_baseline(spark, source_dir):
    train_visits, test_visits = get_visited_merchants(source_dir)
    counts = collections.Counter(
        merchant for visited in train_visits.values() for merchant in visited
    )
    popular_merchants = sorted(
        counts, key=lambda merchant: (-counts[merchant], merchant)
    )
    baseline_hits = sum(
        len(
            test_visits[client].intersection(
                [m for m in popular_merchants if m not in visited][:10]
            )
        )
        for client, visited in train_visits.items()
    )
    recommended = collect_validated_recommendations(spark, source_dir, train_visits)
    assert (
        sum(len(test_visits[client] & top_k) for client, top_k in recommended.items())
        > baseline_hits
    )


def test_all_unvisited_merchants_are_recommended_when_few_exist(
    spark, tmp_path, tiny_slices
):
    input_dir = write_sources(tmp_path, **make_edge_case_tables(seed=7))
    assert any(
        collect_validated_recommendations(
            spark, input_dir, get_visited_merchants(input_dir)[0]
        ).values()
    )


@pytest.fixture
def cards_and_customers(spark, warehouse_dir):
    return map(
        Warehouse(spark, warehouse_dir).read, (tables.DIM_CARD, tables.DIM_CUSTOMER)
    )


def test_limit_estimates_halve_baseline_error_without_target_leakage(
    cards_and_customers,
):
    cards_df, customers_df = cards_and_customers
    result_pdf = (
        credit_limits.estimate_credit_limits(cards_df, customers_df)
        .orderBy("card_key")
        .toPandas()
    )
    assert len(result_pdf) == cards_df.count()
    assert (
        np.isfinite(result_pdf.estimated_limit).all()
        and (result_pdf.estimated_limit > 0).all()
    )

    splits = result_pdf.astype({"credit_limit": float}).groupby("split")
    train_pdf = splits.get_group("train")
    test_pdf = splits.get_group("test")
    log_mae = np.log(test_pdf.estimated_limit / test_pdf.credit_limit).abs().mean()
    assert (
        log_mae
        <= np.log(train_pdf.credit_limit.median() / test_pdf.credit_limit).abs().mean()
        / 2
    )

    factor = F.when(F.col("card_key") % 5 == 0, 99).otherwise(1)
    perturbed_df = cards_df.withColumn("credit_limit", F.col("credit_limit") * factor)
    rerun_pdf = (
        credit_limits.estimate_credit_limits(perturbed_df, customers_df)
        .orderBy("card_key")
        .toPandas()
    )
    assert np.allclose(rerun_pdf.estimated_limit, result_pdf.estimated_limit, rtol=1e-9)


def test_limit_estimates_recover_known_relationship(spark, tmp_path):
    incomes = {id: 1000 * id for id in range(1, 61)} | {
        61: "junk",
        62: "-5k",
        63: "1e15",
    }
    factors = {"Credit": 2, "Debit": 5}
    cards = [
        card(10 * id + factor, id, card_type=card_type, credit_limit=100 * id * factor)
        for id in range(1, 61)
        for card_type, factor in factors.items()
    ]
    unlabeled_cards = [
        card(1000 + id, id, card_type="Debit") for id in (30, 61, 62, 63, 99)
    ]
    users = [text_row(id=id, yearly_income=income) for id, income in incomes.items()]
    input_dir = write_sources(
        tmp_path, raw_cards=cards + unlabeled_cards, raw_users=users
    )

    rows = jobs.credit_limit_estimates(spark, input_dir).orderBy("card_key").collect()
    max_train_limit = max(row.credit_limit for row in rows if row.split == "train")
    for row in rows[: len(cards)]:
        expected = float(min(row.credit_limit, max_train_limit))
        assert row.split == ("test" if row.card_key % 5 == 0 else "train")
        assert row.estimated_limit == pytest.approx(expected, rel=0.01)
    imputed_limits = [row.estimated_limit for row in rows if row.split == "missing"]
    assert imputed_limits[0] == pytest.approx(15_000, rel=0.01)
    assert len(imputed_limits) == 5 and all(
        199 < estimate < 30_001 for estimate in imputed_limits
    )


@pytest.mark.parametrize("known_limit", [None, 250])
def test_limit_estimates_with_zero_or_one_training_card(
    cards_and_customers, known_limit
):
    cards_df, customers_df = cards_and_customers
    limit_col = F.when(F.col("card_key") == 1, known_limit).cast("decimal(18,2)")
    cards_df = cards_df.withColumn("credit_limit", limit_col)
    result_df = credit_limits.estimate_credit_limits(cards_df, customers_df)
    (estimate,) = {row.estimated_limit for row in result_df.collect()}
    assert estimate == pytest.approx(known_limit)


def test_communities_meet_modularity_threshold_and_are_deterministic(
    spark, source_dir, settings
):
    result = merchant_communities(spark, source_dir).collect()
    community_by_node = {
        (row.node_type, row.node_id): row.community_id for row in result
    }
    edges = {
        (("customer", row.client_id), ("merchant", row.merchant_id))
        for row in fetch_sql_rows(
            "FROM clean_transactions WHERE amount > 0", source_dir
        )
        if row.client_id is not None and row.merchant_id is not None
    }
    degrees = collections.Counter(node for edge in edges for node in edge)
    assert len(result) == len(degrees)
    assert {(row.node_type, row.node_id): row.degree for row in result} == degrees

    volumes = collections.Counter(
        community_by_node[node] for edge in edges for node in edge
    )
    intra_edge_ratio = sum(
        community_by_node[a] == community_by_node[b] for a, b in edges
    ) / len(edges)
    assert None not in volumes
    assert (
        intra_edge_ratio
        - sum((volume / (2 * len(edges))) ** 2 for volume in volumes.values())
        >= 0.3
    )

    settings({"spark.sql.shuffle.partitions": 3})
    assert sorted(merchant_communities(spark, source_dir).collect()) == sorted(result)


def test_clusters_linked_only_by_hub_merchant_are_separate_communities(
    spark, tmp_path, tiny_slices
):
    clusters = [range(start, start + 8) for start in (10, 20, 30)]
    edges = [
        (client, merchant)
        for ids in clusters
        for client in ids
        for merchant in (*ids[:5], 99)
    ]
    excluded_rows = [
        payment(1, client_id=None),
        payment(2, amount="-$5", client_id=77),
        payment(3, "x"),
    ]
    rows = [
        payment(4, client_id=client, merchant_id=merchant)
        for client, merchant in edges * 2
    ] + excluded_rows
    result = merchant_communities(
        spark, write_sources(tmp_path, raw_transactions=rows)
    ).collect()

    assert len(result) == 3 * (8 + 5) + 1
    assignments = {
        (row.node_id // 10, row.community_id) for row in result if row.node_id != 99
    }
    assert len(assignments) == len({community for _, community in assignments}) == 3
