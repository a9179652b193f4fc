import re
import string

import pytest
from pyspark.sql import functions as F

from cardmart.llm.decontamination import (
    find_benchmark_matches,
    summarize_contamination,
    winnow,
)
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    documents,
    random_text,
    uses_python_udf,
    words,
)

ITEM_SCHEMA = "item_id long, text string"
ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split(text):
    return re.findall(
        r"[0-9a-z\x80-\U0010FFFF]+", (text or "").translate(ASCII_LOWERCASE_MAP)
    )


def brute_force_contamination(text, items):
    doc_tokens = split(text)
    matched_positions = set()
    item_ids = set()
    for item_id, item_text in items:
        item_tokens = split(item_text)
        length = min(len(item_tokens), 10)
        ngrams = {
            tuple(item_tokens[i : i + length])
            for i in range(len(item_tokens) - length + 1)
        }
        for start in range(len(doc_tokens) - length + 1):
            if length and tuple(doc_tokens[start : start + length]) in ngrams:
                matched_positions.update(range(start, start + length))
                item_ids.add(item_id)
    return len(doc_tokens), len(matched_positions), sorted(item_ids)


@pytest.mark.parametrize("gram", [5, 2])
def test_contamination_summary_matches_brute_force(spark, gram):
    passage = words(40, "passage")
    items = [
        (1, " ".join(passage)),
        (1, " ".join(passage)),
        (2, " ".join(passage[25:])),
        (3, None),
        (4, "?!"),
        (5, "la " * 12),
        (6, "Été été"),
        *(
            (10 + length, random_text(length, f"short {length}"))
            for length in range(1, 12)
        ),
        *((30 + i, " ".join(words(14, i, vocabulary=2))) for i in range(5)),
    ]
    texts = [
        None,
        "",
        "la " * 9,
        "La, " * 30,
        "été Été ÉTÉ",
        "x Été-été",
        *(
            f"{random_text(i % 7, i)} {' '.join(passage[i : i + 9 + i % 3])} {random_text(i % 4, -i)}"
            for i in range(30)
        ),
        *(
            f"{random_text(length % 3, 0)} {random_text(length, f'short {length}').upper()}"
            for length in range(1, 12)
        ),
        *(" ".join(words(300, f"binary {i}", vocabulary=2)) for i in range(5)),
        f"{random_text(60_000, 'long')} {'; '.join(passage[-10:])}",
    ]
    summary_df = summarize_contamination(
        documents(spark, texts), spark.createDataFrame(items, ITEM_SCHEMA), gram=gram
    )
    assert sorted(summary_df.collect()) == [
        (i, *brute_force_contamination(text, items)) for i, text in enumerate(texts)
    ]
    assert not uses_python_udf(summary_df)


def test_matches_report_passage_positions(spark):
    item_text = random_text(11, "item")
    docs_df = spark.createDataFrame(
        [(7, f"a b {item_text} c")] * 2 + [(None, item_text)], DOCUMENT_SCHEMA
    )
    matches_df = find_benchmark_matches(
        docs_df, spark.createDataFrame([(3, item_text)], ITEM_SCHEMA)
    )
    assert sorted(matches_df.collect()) == [(7, 3, 2, 10), (7, 3, 3, 10)]


def test_winnowing_has_expected_density_and_covers_every_window(spark):
    words_df = spark.createDataFrame([(words(20_000, 0),)], "words array<string>")
    positions = words_df.select(winnow(F.col("words"), 10, 5)["position"]).first()[0]
    assert len(positions) / 20_000 == pytest.approx(2 / 7, abs=0.01)
    assert max(b - a for a, b in zip(positions, positions[1:])) <= 6


def test_empty_benchmark_reports_no_contamination(spark):
    summary_df = summarize_contamination(
        documents(spark, ["a b"]), spark.createDataFrame([], ITEM_SCHEMA)
    )
    assert summary_df.collect() == [(0, 2, 0, [])]
