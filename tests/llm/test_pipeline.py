import pytest

import corpus_pipeline
from tests.llm.corpora import (
    collect_by_id,
    apply_random_edits,
    random_text,
    with_clashing_columns,
    words,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
STAGES = dict(corpus_pipeline.STAGES)
# Synthetic stand-in for a toxic term.
TOXIC_WORD = "grobnik"
PASSAGE = random_text(60, "passage")
ITEM = random_text(12, "item")
ORIGINAL = words(300, "original")
TEXTS = {
    **{i: f"{random_text(40, i)} {TOXIC_WORD * (i % 4 == 0)}" for i in range(200)},
    200: f"{random_text(30, 'a')}\n{PASSAGE}",
    201: f"{PASSAGE}\n{random_text(30, 'b')}",
    202: f"{random_text(30, 'a')}\n{PASSAGE}",
    203: " ".join(ORIGINAL),
    204: " ".join(apply_random_edits(ORIGINAL, 3, 0)),
    205: f"{random_text(50, 'c')} {ITEM}",
    206: None,
    207: "",
}


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("corpus")
    rows = [
        (i, text, None, ("a", "b", None)[i % 3], len(text or ""))
        for i, text in TEXTS.items()
    ]
    tables = {
        "documents": with_clashing_columns(
            spark.createDataFrame(
                [*rows, rows[1], (None, "no id", None, None, None)], SCHEMA
            )
        ),
        "labels": spark.createDataFrame(
            [(i, int(i % 4 == 0)) for i in range(160)], "doc_id long, toxic int"
        ),
        "benchmark": spark.createDataFrame([(1, ITEM)], "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(str(base_dir / f"{name}.parquet"))
    return str(base_dir)


@pytest.fixture(scope="module")
def docs(spark, corpus_dir):
    return spark.read.parquet(f"{corpus_dir}/documents.parquet")


@pytest.mark.parametrize(
    "stage, dropped",
    [
        ("toxicity", range(0, 200, 4)),
        ("line_dedup", [202]),
        ("near_duplicates", [202, 204]),
        ("decontamination", [205]),
    ],
)
def test_stage_drops_expected_documents_and_preserves_schema(
    spark, docs, corpus_dir, stage, dropped
):
    filtered_df = STAGES[stage](spark, docs, corpus_dir)
    assert filtered_df.dtypes == docs.dtypes
    expected = {i: text for i, text in TEXTS.items() if i not in dropped}
    if stage == "line_dedup":
        expected[201] = random_text(30, "b")
    actual = {
        i: (row.text, row.n_chars, row.score)
        for i, row in collect_by_id(filtered_df).items()
    }
    assert actual == {
        i: (text, len(text or ""), "extra") for i, text in expected.items()
    }


@pytest.mark.parametrize("stage", STAGES)
def test_stage_handles_empty_input(spark, docs, corpus_dir, stage):
    assert STAGES[stage](spark, docs.filter("doc_id < 0"), corpus_dir).collect() == []


def test_final_mix_excludes_documents_dropped_by_any_stage(spark, corpus_dir):
    mixed_rows = corpus_pipeline.run(spark, corpus_dir).collect()
    assert {row.doc_id for row in mixed_rows}.isdisjoint(
        [*range(0, 200, 4), 202, 204, 205]
    )
    word_counts = [
        sum(len(row.text.split()) for row in mixed_rows if row.source == s)
        for s in ("a", "b", None)
    ]
    assert [count / sum(word_counts) for count in word_counts] == pytest.approx(
        [5 / 8, 2 / 8, 1 / 8], abs=0.01
    )
