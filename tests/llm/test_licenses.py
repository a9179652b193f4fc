import itertools
import re

import pytest

from cardmart.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    LICENSE_PASSAGES,
    build_default_templates,
)
from cardmart.llm.licenses import ROWS_PER_BAND, WIDE_WINDOWS, find_license_matches
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    documents,
    apply_random_edits,
    random_text,
    uses_python_udf,
    words,
)

TEMPLATE_SCHEMA = "license string, text string"


def word_bigrams(text):
    tokens = re.findall(r"\w+", text.lower())
    return set(zip(tokens, tokens[1:]))


def test_each_default_template_matches_only_its_own_license(spark):
    templates = build_default_templates(spark).collect()
    texts = [
        f"{random_text(i % 8, i)}\n{row.text.upper()} {random_text(i % 3, -i)}"
        for i, row in enumerate(templates)
    ]
    matches_df = find_license_matches(
        documents(spark, texts), build_default_templates(spark)
    )
    expected = [(i, row.license, 1.0, i % 8) for i, row in enumerate(templates)]
    assert sorted(matches_df.drop("end").collect()) == expected
    assert not uses_python_udf(matches_df)


def test_containment_of_edited_passages_matches_brute_force(spark):
    templates = {
        str(length): words(length, length) for length in (3, 7, 9, 12, 16, 30, 200)
    }
    texts = [
        f"{random_text(seed, seed)} {' '.join(apply_random_edits(tokens, len(tokens) * percent // 100, seed))} end"
        for tokens in templates.values()
        for percent in (0, 7, 10, 12, 15, 34)
        for seed in range(6)
    ]
    containments = {
        (i, name): len(word_bigrams(" ".join(tokens)) & word_bigrams(text))
        / (len(tokens) - 1)
        for i, text in enumerate(texts)
        for name, tokens in templates.items()
    }
    templates_df = spark.createDataFrame(
        [(n, " ".join(w)) for n, w in templates.items()], TEMPLATE_SCHEMA
    )
    matches = find_license_matches(documents(spark, texts), templates_df).collect()
    expected = {
        key: containment
        for key, containment in containments.items()
        if containment >= 0.8
    }
    assert {(row.doc_id, row.license): row.containment for row in matches} == expected


def test_handles_nulls_duplicates_long_texts_and_scattered_words(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "reserved"),
        (None, "All rights reserved"),
        (4, f"all rights {random_text(30, 0)} rights reserved"),
        *[
            (
                5,
                f"{LICENSE_PASSAGES['MIT']} {random_text(80_000, 1)} All rights reserved",
            )
        ]
        * 2,
        (6, "All rights reserved. " * 3000),
    ]
    matches_df = find_license_matches(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA), build_default_templates(spark)
    )
    assert sorted(matches_df.select("doc_id", "license").collect()) == [
        (5, ALL_RIGHTS_RESERVED),
        (5, "MIT"),
        (6, ALL_RIGHTS_RESERVED),
    ]


@pytest.mark.parametrize(
    "texts, templates",
    [([], [("A", "a b c")]), (["a b c"], [(None, "a b c"), ("B", "a")])],
)
def test_empty_corpus_or_invalid_templates_return_no_matches(spark, texts, templates):
    assert find_license_matches(
        documents(spark, texts), spark.createDataFrame(templates, TEMPLATE_SCHEMA)
    ).isEmpty()


@pytest.mark.parametrize("recall", [0.9, 0.999, 0.999999])
def test_band_count_is_minimal_for_target_recall(recall):
    miss_prob = 1 - (5 / 7) ** ROWS_PER_BAND
    assert (
        1 - miss_prob ** (WIDE_WINDOWS.bands(recall) - 1)
        < recall
        <= 1 - miss_prob ** WIDE_WINDOWS.bands(recall)
    )


def test_license_outscored_in_one_passage_still_matches_another(spark):
    similar_licenses = (
        "BSD-2-Clause",
        "BSD-3-Clause",
        "GPL-2.0",
        "GPL-3.0",
        "LGPL-3.0",
    )
    notices = [
        *((name, LICENSE_PASSAGES[name]) for name in similar_licenses),
        ("GPL-2.0", "SPDX-License-Identifier: GPL-2.0"),
        ("Apache-2.0", "under the Apache License, Version 2.0"),
    ]
    # Build synthetic notice files with two notices each, adjacent or separated by filler text.
    texts, expected = [], []
    for notice_pair in itertools.permutations(notices, 2):
        if notice_pair[0][0] == notice_pair[1][0]:
            continue
        for gaps in itertools.product((0, 7, 60), (0, 3, 150)):
            text = ""
            for gap, (name, notice) in zip(gaps, notice_pair):
                text += f" {random_text(gap, gap)}\n"
                start = len(re.findall(r"\w+", text))
                text += notice
                expected.append(
                    (len(texts), name, 1.0, start, len(re.findall(r"\w+", text)))
                )
            texts.append(text)
    matches_df = find_license_matches(
        documents(spark, texts), build_default_templates(spark)
    )
    assert sorted(map(tuple, matches_df.collect())) == sorted(expected)
