"""Train a random forest with Spark ML and export it as a plain SQL expression."""

from collections.abc import Sequence

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

from cardmart.sources.scratch import new_scratch_path


def fit_forest(
    train_df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    num_trees: int,
    max_depth: int,
) -> str:
    """Fit a random forest and return a SQL expression for the probability that the label is 1.

    The expression reads ``feature_cols`` and averages the predictions of all trees. It contains the
    entire model, so it can be stored and reviewed, and needs no dependencies on the executors.
    """
    spark = train_df.sparkSession
    assembled = VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(train_df)
    classifier = RandomForestClassifier(
        labelCol=label_col,
        numTrees=num_trees,
        maxDepth=max_depth,
        featureSubsetStrategy="onethird",
        seed=0,
    )
    model_path = new_scratch_path(spark)
    classifier.fit(assembled).write().save(model_path)
    # The collect is bounded: each tree has fewer than 2 ** (max_depth + 1) nodes.
    node_rows = spark.read.parquet(f"{model_path}/data").collect()
    nodes = {(tree_id, node.id): node for tree_id, node in node_rows}

    def to_sql(tree_id: int, node_id: int) -> str:
        node = nodes[tree_id, node_id]
        if node.leftChild < 0:
            return f"{1 - node.impurityStats[0] / (sum(node.impurityStats) or 1):.4f}D"
        (threshold,) = node.split.leftCategoriesOrThreshold
        condition = f"{feature_cols[node.split.featureIndex]} <= {threshold!r}D"
        return f"if({condition}, {to_sql(tree_id, node.leftChild)}, {to_sql(tree_id, node.rightChild)})"

    # Spark skips codegen for the array passed to aggregate(). Compiling all the trees would produce
    # a single method too large to optimise.
    tree_exprs = ", ".join(to_sql(tree_id, 0) for tree_id in range(num_trees))
    return f"aggregate(array({tree_exprs}), 0D, (total, vote) -> total + vote) / {num_trees}"
