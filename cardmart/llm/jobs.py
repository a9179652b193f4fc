"""Jobs that run each operator on a corpus directory with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmart.llm.corpus import collect_per_document, read_table
from cardmart.llm.decontamination import summarize_contamination
from cardmart.llm.embedding_dedup import find_near_duplicate_vectors
from cardmart.llm.html_text import extract_main_text
from cardmart.llm.jaccard_join import find_near_duplicate_groups
from cardmart.llm.license_templates import build_default_templates
from cardmart.llm.licenses import find_license_matches
from cardmart.llm.line_dedup import remove_repeated_blocks
from cardmart.llm.mixing import assign_cyclic_weights, plan_mix
from cardmart.llm.toxicity import train_toxicity

SOURCE_WEIGHTS = (5, 2, 1)
TOXICITY_THRESHOLD = 0.3


def embedding_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Group embeddings linked by cosine similarity >= 0.9, and flag one per group to keep."""
    return find_near_duplicate_vectors(
        read_table(spark, corpus_dir, "embeddings"), threshold=0.9
    )


def source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Plan a data mix the size of the corpus, with source weights cycling through 5, 2 and 1."""
    documents = read_table(spark, corpus_dir, "documents")
    plan = plan_mix(documents, assign_cyclic_weights(documents, SOURCE_WEIGHTS))
    sampled_size = (F.col("copies") * F.col("size")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_size, "source", "copies"
    )


def benchmark_contamination(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's word-level 10-gram overlap with benchmark items."""
    summary = summarize_contamination(
        *(read_table(spark, corpus_dir, name) for name in ("documents", "benchmark"))
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return summary.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def deduplicated_lines(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove from each document the blocks of lines that appear in earlier documents."""
    deduplicated = remove_repeated_blocks(
        read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    )
    return deduplicated.select("document.*", "n_lines_removed")


def near_duplicate_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Group documents whose four-word shingles have a Jaccard similarity of at least 0.85."""
    return find_near_duplicate_groups(
        read_table(spark, corpus_dir, "documents"), width=4, threshold=0.85
    )


def page_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Extract the article text from each web page."""
    pages = read_table(spark, corpus_dir, "pages")
    extracted = pages.select("page_id", "url", extract_main_text("html").alias("text"))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def document_licenses(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """List the licenses detected in each document, with their match positions."""
    documents = read_table(spark, corpus_dir, "documents")
    doc_matches = collect_per_document(
        documents,
        find_license_matches(documents, build_default_templates(spark)),
        "matches",
    )
    return doc_matches.select(
        "doc_id", F.col("matches.license").alias("licenses"), "matches"
    )


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Train a toxicity classifier on 75% of the labels, and score every document."""
    documents = read_table(spark, corpus_dir, "documents")
    scores = train_toxicity(documents, training_labels(spark, corpus_dir)).score(
        documents
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scores.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def training_labels(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the training split of the labels. The rest are held out for evaluation."""
    return read_table(spark, corpus_dir, "labels").filter(~_is_held_out())


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2
