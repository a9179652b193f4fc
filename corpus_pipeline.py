"""Build a training mix from raw documents: filter, deduplicate, decontaminate and reweight.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory containing the
labels and the benchmark, and processes the previous stage's full output. Unused columns pass
through unchanged. Every stage drops documents with a null id and resolves duplicate ids by keeping
the lexicographically greatest text. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmart.llm.corpus import (
    deduplicate_by_key,
    read_table,
    materialize,
    exclude_documents,
)
from cardmart.llm.decontamination import find_benchmark_matches
from cardmart.llm.jaccard_join import find_near_duplicate_groups
from cardmart.llm.jobs import SOURCE_WEIGHTS, TOXICITY_THRESHOLD, training_labels
from cardmart.llm.line_dedup import remove_repeated_blocks
from cardmart.llm.mixing import apply_mix, assign_cyclic_weights, plan_mix
from cardmart.llm.toxicity import train_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored as toxic by a model trained on the labelled documents in ``sf_dir``."""
    model = train_toxicity(
        read_table(spark, sf_dir, "documents"), training_labels(spark, sf_dir)
    )
    docs = deduplicate_by_key(docs)
    return exclude_documents(
        docs, model.score(docs).filter(F.col("score") >= TOXICITY_THRESHOLD)
    )


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove blocks that appear in earlier documents, and drop any document this leaves blank.

    Documents that were already null or blank are kept. ``n_chars`` is recomputed for modified text.
    """
    document = F.col("document")
    has_removed_lines = F.col("n_lines_removed") > 0
    deduplicated = remove_repeated_blocks(docs).filter(
        ~has_removed_lines | document["text"].rlike(r"\S")
    )
    if "n_chars" in docs.columns:
        n_chars = F.length(document["text"]).cast(docs.schema["n_chars"].dataType)
        n_chars = F.when(has_removed_lines, n_chars).otherwise(document["n_chars"])
        deduplicated = deduplicated.withColumn(
            "document", document.withField("n_chars", n_chars)
        )
    return deduplicated.select("document.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id per near-duplicate cluster (5-word shingles, Jaccard threshold 0.8)."""
    docs = deduplicate_by_key(docs)
    return exclude_documents(
        docs, find_near_duplicate_groups(docs).filter("doc_id != component_id")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item."""
    docs = deduplicate_by_key(docs)
    return exclude_documents(
        docs, find_benchmark_matches(docs, read_table(spark, sf_dir, "benchmark"))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight; ``copy`` numbers the repeats."""
    return apply_mix(docs, plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", cut_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
