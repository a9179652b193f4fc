"""Helpers for building small random corpora, and reference implementations of the operators."""

import random

DOCUMENT_SCHEMA = "doc_id long, text string"


def words(count: int, seed: object, vocabulary: int = 5000) -> list[str]:
    rng = random.Random(str(seed))
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def random_text(count: int, seed: object) -> str:
    return " ".join(words(count, seed))


def apply_random_edits(original: list[str], num_edits: int, seed: object) -> list[str]:
    rng = random.Random(str(seed))
    result = list(original)
    for position in rng.sample(range(len(result)), num_edits):
        result[position] = f"edit{rng.randrange(10**9)}"
    return result


def documents(spark, texts, partitions: int = 3):
    """Build documents with IDs from 0, plus columns that clash with operator-internal names."""
    df = spark.createDataFrame(list(enumerate(texts)), DOCUMENT_SCHEMA).repartition(
        partitions
    )
    return with_clashing_columns(df)


def with_clashing_columns(df):
    names = (
        "count",
        "size",
        "score",
        "hash",
        "key",
        "start",
        "row",
        "copies",
        "document",
        "cuts",
    )
    return df.selectExpr("*", *(f"'extra' AS {name}" for name in names))


def collect_by_id(df, key: str = "doc_id") -> dict:
    rows = df.collect()
    rows_by_id = {row[key]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def reference_components(nodes, edges) -> dict:
    labels = {node: node for node in nodes}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def uses_python_udf(df) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(node in plan for node in ("Python", "Pandas", "Arrow"))
