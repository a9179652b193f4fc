"""Tests for secret scanning. All credentials are fake, randomly generated and grant no access."""

import random
import string

import pytest

from cardmart.llm.secret_scan import candidates, build_corpus_dictionary, train_scanner
from tests.llm.corpora import DOCUMENT_SCHEMA, documents, random_text, uses_python_udf

FINDING_SCHEMA = (
    "value string, before string, after string, path string, is_secret boolean"
)
VOCABULARY = (
    "account buffer client default error format handler index layout manager".split()
)


def finding(rng: random.Random) -> tuple:
    token = "".join(
        rng.choices(string.ascii_letters + string.digits, k=rng.randrange(16, 40))
    )
    digest = "".join(rng.choices("0123456789abcdef", k=40))
    identifier = "".join(word.title() for word in rng.sample(VOCABULARY, 4))
    value, before, path, is_secret = rng.choice(
        [
            (token, "use ", "src/app.py", True),
            (token, "use ", "tests/login.py", False),
            (digest, "token = ", "src/app.py", True),
            (digest, "commit = ", "src/app.py", False),
            (identifier, "use ", "src/app.py", False),
            ("<your-password>", "password: ", None, False),
        ]
    )
    return value, before, rng.choice([None, " here"]), path, is_secret


def make_findings(spark, count: int, seed: int):
    rng = random.Random(seed)
    return spark.createDataFrame([finding(rng) for _ in range(count)], FINDING_SCHEMA)


@pytest.fixture(scope="module")
def dictionary(spark):
    return build_corpus_dictionary(
        documents(spark, [" ".join(VOCABULARY), "Error, error x1y2", None])
    )


@pytest.fixture(scope="module")
def scanner(spark, dictionary):
    invalid_df = spark.createDataFrame(
        [(None, "", "", "", True), ("x", "", "", "", None)], FINDING_SCHEMA
    )
    return train_scanner(
        make_findings(spark, 900, seed=1).union(invalid_df), dictionary
    )


def test_dictionary_contains_corpus_words(dictionary):
    assert sorted(word for (word,) in dictionary.collect()) == VOCABULARY


def test_classifies_held_out_findings_by_value_context_and_path(spark, scanner):
    scored_df = scanner.score(make_findings(spark, 400, seed=2))
    rows = scored_df.collect()
    assert len(rows) == 400
    assert sum((row.score >= 0.5) == row.is_secret for row in rows) >= 396
    assert not uses_python_udf(scored_df)


def test_extracts_assigned_values_and_long_tokens_with_offsets(spark):
    text = 'é😀 pw="hunter22" incomprehensibilities Zm9vYmFyYmF6cXV4MTIz== https://example.org a=b'
    rows = sorted(candidates(documents(spark, [text])).collect())
    assert [row.value for row in rows] == ["hunter22", "Zm9vYmFyYmF6cXV4MTIz=="]
    assert all(text[row.start :].startswith(row.value) for row in rows)
    assert rows[0].before == 'é😀 pw="'


def test_scan_finds_secret_at_end_of_long_text_without_false_positives(spark, scanner):
    digest = "9c1f4e7a02b85d36f0a1c4e9b7d2583a6e0f41bc"
    long_text = f"{random_text(100_000, 0)} commit = {digest} and token = {digest}"
    rows = [
        (1, long_text),
        (1, long_text),
        (2, None),
        (3, ""),
        (4, "use DefaultErrorHandlerIndex"),
    ]
    secrets_df = scanner.scan(spark.createDataFrame(rows, DOCUMENT_SCHEMA))
    assert secrets_df.drop("score").collect() == [(1, len(long_text) - 40, 40)]
    assert scanner.scan(documents(spark, [])).isEmpty()


def test_million_character_token_is_single_candidate(spark, scanner):
    secrets_df = scanner.scan(documents(spark, ["Error7" * 170_000]), cutoff=0)
    assert secrets_df.drop("score").collect() == [(0, 0, 1_020_000)]


def test_reports_all_candidates_without_training_data(spark, dictionary):
    untrained_scanner = train_scanner(
        spark.createDataFrame([], FINDING_SCHEMA), dictionary
    )
    assert untrained_scanner.scan(documents(spark, ["a=bcdefg"])).collect() == [
        (0, 2, 6, 1.0)
    ]
