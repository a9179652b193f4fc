"""Integration tests that run the LLM jobs on the sample corpus."""

import html
import re

import pytest
from pyspark.sql import functions as F

from cardmart.definitions import load_definition
from cardmart.llm import jobs
from cardmart.llm.corpus import read_table
from tests.comparison import assert_matches_sql


@pytest.mark.parametrize(
    "job",
    [
        jobs.embedding_duplicates,
        jobs.benchmark_contamination,
        jobs.near_duplicate_documents,
    ],
)
def test_job_matches_sql_definition(spark, source_dir, job):
    assert (
        assert_matches_sql(
            job(spark, source_dir), load_definition(job.__name__), source_dir
        )
        > 0
    )


def test_each_source_is_within_one_percent_of_target(spark, source_dir):
    mix_df = jobs.source_mix(spark, source_dir)
    by_source = mix_df.groupBy("source", "source_size", "target")
    source_totals = by_source.agg(F.sum("taken").alias("taken")).collect()
    assert sum(row.target for row in source_totals) == pytest.approx(
        sum(row.source_size for row in source_totals)
    )
    assert [row.taken for row in source_totals] == pytest.approx(
        [row.target for row in source_totals], rel=0.01
    )
    assert mix_df.filter("taken > 3 * size").isEmpty()


def test_page_text_matches_article_element(spark, source_dir):
    pages_df = read_table(spark, source_dir, "pages")
    for row in jobs.page_texts(spark, source_dir).join(pages_df, "page_id").collect():
        article = re.search("<article>(.*)</article>", row.html, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        assert (row.text, row.n_chars) == (
            "\n".join(filter(None, blocks)),
            len(row.text),
        )


def test_detected_licenses_match_notices_in_text(spark, source_dir):
    notices = {
        "Apache-2.0": "Apache License",
        "CC-BY-NC-4.0": "CC BY-NC",
        "GPL-3.0": "GNU General",
        "LicenseRef-All-Rights-Reserved": "All rights reserved",
        "MIT": "under the MIT License",
    }
    docs_df = read_table(spark, source_dir, "documents")
    for row in (
        jobs.document_licenses(spark, source_dir).join(docs_df, "doc_id").collect()
    ):
        assert row.licenses == [
            name for name, notice in notices.items() if notice in row.text
        ]


def test_toxicity_precision_and_recall_on_held_out_labels(spark, data_dir):
    corpus_dir = str(data_dir / "sf0.1")
    held_out_df = (
        jobs.toxicity_scores(spark, corpus_dir)
        .filter("held_out")
        .join(read_table(spark, corpus_dir, "labels"), "doc_id")
    )
    true_positives, predicted_positives, actual_positives = held_out_df.selectExpr(
        "sum(predicted * toxic)", "sum(predicted)", "sum(toxic)"
    ).first()
    assert (
        true_positives / predicted_positives >= 0.9
        and true_positives / actual_positives >= 0.9
    )
