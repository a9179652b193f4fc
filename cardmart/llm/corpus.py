"""Corpus table access and helpers shared by all corpus operators."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmart.operators.joins import MAX_BROADCAST_ROWS, broadcast_if_small
from cardmart.sources.files import Location
from cardmart.sources.scratch import stage

STAGING_SPARK_CONF = {
    # Shuffle files otherwise remain until the next garbage collection, so a multi-step job
    # would need disk space for all of its steps at once.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Each batch of text is copied several times off-heap during the transfer to Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
}


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(str(Location(spark, corpus_dir) / f"{name}.parquet"))


def materialize(df: DataFrame) -> DataFrame:
    """Stage ``df`` on shared storage with ``STAGING_SPARK_CONF`` temporarily applied."""
    conf = df.sparkSession.conf
    original_conf = {name: conf.get(name) for name in STAGING_SPARK_CONF}
    try:
        for name, value in STAGING_SPARK_CONF.items():
            conf.set(name, value)
        return stage(df)
    finally:
        for name, value in original_conf.items():
            conf.set(name, value)


def materialize_narrow(df: DataFrame) -> DataFrame:
    """Materialize narrow shuffle output, such as ids and counts, as one file per core.

    Shuffle partitions are sized for full texts, so writing them as is would create many small files.
    """
    return materialize(df.repartition(df.sparkSession.sparkContext.defaultParallelism))


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", content: str = "text"
) -> DataFrame:
    """Drop null keys and deduplicate on ``key``, keeping the row with the greatest ``content``.

    Only the keys are shuffled, plus the full rows of any duplicate keys.
    """
    df = df.filter(F.col(key).isNotNull())
    duplicate_keys = df.groupBy(key).count().filter("count > 1").select(key)
    if duplicate_keys.isEmpty():
        return df
    duplicate_keys = broadcast_if_small(materialize(duplicate_keys))
    row = F.struct("*")
    max_row = F.max_by(row, F.struct(content, F.to_json(row))).alias("row")
    deduplicated = (
        df.join(duplicate_keys, key, "left_semi")
        .groupBy(key)
        .agg(max_row)
        .select("row.*")
    )
    return deduplicated.unionByName(df.join(duplicate_keys, key, "left_anti"))


def select_unique_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, deduplicated on ``doc_id``."""
    return deduplicate_by_key(documents.select(F.col("doc_id").cast("long"), "text"))


def join_details(
    texts: DataFrame, details: DataFrame, output_col: str, how: str = "inner"
) -> DataFrame:
    """Join each document to a sorted array of its rows in the narrow, materialized ``details``.

    The details are broadcast when their row count is small enough, to avoid shuffling the texts.
    """
    fields = [column for column in details.columns if column != "doc_id"]
    details_by_doc = details.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct(*fields))).alias(output_col)
    )
    if details.count() <= MAX_BROADCAST_ROWS:
        details_by_doc = F.broadcast(details_by_doc)
    return texts.join(details_by_doc, "doc_id", how)


def exclude_documents(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is not in ``rejected``, preserving all columns."""
    rejected_ids = broadcast_if_small(materialize(rejected.select("doc_id")))
    return documents.join(
        rejected_ids, documents["doc_id"] == rejected_ids["doc_id"], "left_anti"
    )


def collect_per_document(
    documents: DataFrame, findings: DataFrame, output_col: str
) -> DataFrame:
    """Return one row per ``doc_id`` with a sorted, possibly empty array of its findings."""
    fields = [column for column in findings.columns if column != "doc_id"]
    finding_structs = findings.select("doc_id", F.struct(*fields).alias(output_col))
    combined = (
        documents.select("doc_id")
        .dropna()
        .unionByName(finding_structs, allowMissingColumns=True)
    )
    return combined.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(output_col)).alias(output_col)
    )
