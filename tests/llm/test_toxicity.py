"""Tests for the toxicity classifier. All toxic phrases are synthetic."""

import numpy as np
import pytest

from cardmart.llm.toxicity import FtrlProximal, TrainingConfig, train_toxicity
from tests.llm.corpora import DOCUMENT_SCHEMA, collect_by_id, documents, random_text

LABEL_SCHEMA = "doc_id long, toxic int"
# A unigram, a bigram and a skip-gram are toxic. The reversed bigram and skip-gram are non-toxic.
LABELLED_PHRASES = [
    ("Grobnik!", 1),
    ("mud eater", 1),
    ("you {} toad", 1),
    ("eater mud", 0),
    ("toad {} you", 0),
    ("", 0),
    ("", 0),
]


@pytest.fixture(scope="module")
def examples():
    phrases = (LABELLED_PHRASES[i % len(LABELLED_PHRASES)] for i in range(1400))
    return [
        (
            f"{random_text(i % 50, i)} {phrase.format(random_text(1, ~i))} {random_text(i % 31, -i)}",
            label,
        )
        for i, (phrase, label) in enumerate(phrases)
    ]


def train_test_model(spark, examples, partitions=3):
    labels = [(i, label) for i, (_, label) in enumerate(examples[:1000])]
    labels = spark.createDataFrame(
        [*labels, *labels[:50], (3, None), (None, 1)], LABEL_SCHEMA
    )
    corpus_df = documents(spark, [text for text, _ in examples], partitions)
    return corpus_df, train_toxicity(
        corpus_df, labels, TrainingConfig(shard_chars=100_000)
    )


@pytest.fixture(scope="module")
def corpus_and_model(spark, examples):
    return train_test_model(spark, examples)


def test_classifies_held_out_texts_with_sparse_weights(examples, corpus_and_model):
    corpus_df, model = corpus_and_model
    scores = collect_by_id(model.score(corpus_df))
    assert all((scores[i].score >= 0.3) == examples[i][1] for i in range(1000, 1400))
    assert len(model.weights) < 20


def test_model_is_independent_of_partitioning(spark, examples, corpus_and_model):
    _, model = train_test_model(spark, examples, partitions=7)
    assert model.weights.tolist() == corpus_and_model[1].weights.tolist()


def test_learns_word_that_is_toxic_only_when_repeated(spark):
    examples = [
        (
            " grobnik ".join(
                random_text(8, f"{i} {part}") for part in range(i % 4 + 1)
            ),
            int(i % 4 > 1),
        )
        for i in range(1200)
    ]
    corpus_df, model = train_test_model(spark, examples)
    scores = collect_by_id(model.score(corpus_df))
    assert all((scores[i].score >= 0.3) == examples[i][1] for i in range(1000, 1200))


def test_weights_are_finite_when_all_labels_are_toxic(spark):
    corpus_df, model = train_test_model(
        spark, [(f"{random_text(10, i)} grobnik", 1) for i in range(50)]
    )
    assert np.isfinite(model.weights).all()
    assert all(0.5 < row.score <= 1 for row in model.score(corpus_df).collect())


def test_handles_null_and_empty_texts_and_detects_toxic_word_at_end_of_long_text(
    spark, corpus_and_model
):
    long_text = random_text(300_000, "long")
    texts = [None, "", long_text, f"{long_text} «GROBNIK»"]
    scores = [
        row.score
        for row in sorted(corpus_and_model[1].score(documents(spark, texts)).collect())
    ]
    assert 0 < scores[0] == scores[1] < 0.3
    assert scores[2] < 0.3 < scores[3] <= 1


def test_scores_are_near_zero_without_toxic_examples(spark):
    corpus_df = spark.createDataFrame(
        [(1, "a"), (1, "a"), (None, "b")], DOCUMENT_SCHEMA
    )
    model = train_toxicity(corpus_df, spark.createDataFrame([], LABEL_SCHEMA))
    assert [row.score < 1e-6 for row in model.score(corpus_df).collect()] == [True] * 3


def test_single_step_matches_ftrl_proximal_update_rule():
    learner = FtrlProximal(2, TrainingConfig(alpha=2, beta=1, l1=0.2, l2=0.25))
    learner.learn(np.array([0]), label=1)
    assert learner.weights().tolist() == pytest.approx(
        [(0.5 - 0.2) / ((1 + 0.5) / 2 + 0.25), 0]
    )
