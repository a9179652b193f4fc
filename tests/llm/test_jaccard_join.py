import itertools
import re
import string
from fractions import Fraction

import pytest

from cardmart.llm import components, jaccard_join
from cardmart.llm.jaccard_join import (
    choose_size_boundary,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    collect_by_id,
    documents,
    apply_random_edits,
    reference_components,
    random_text,
    words,
)

ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text, width):
    tokens = re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWERCASE_MAP)
    )
    return {
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def brute_force_jaccard_join(texts, width, threshold):
    sets = [shingles(text, width) for text in texts]
    min_similarity = Fraction(str(threshold))
    pairs = itertools.combinations(enumerate(sets), 2)
    return sets, {
        (i, j)
        for (i, a), (j, b) in pairs
        if a and len(a & b) >= min_similarity * len(a | b)
    }


@pytest.fixture(scope="module")
def texts():
    cluster_base = words(150, "crowd")
    long_text = words(30_000, "long")
    footer = random_text(40, "footer")
    near_threshold = [
        " ".join(
            apply_random_edits(words(length, length), num_edits, (length, num_edits))
        )
        for length in (6, 12, 25, 60, 200)
        for num_edits in range(6)
    ]
    return [
        *(
            None,
            "",
            " \t\n",
            None,
            "one",
            "ONE",
            "one two",
            "one\ttwo ",
            "É",
            "é",
            "a\xa0b",
            "a b",
        ),
        *(" ".join(words(30, "growing")[:length]) for length in range(1, 30)),
        *near_threshold,
        *(" ".join(apply_random_edits(cluster_base, i % 5, i)) for i in range(90)),
        *(f"{random_text(i % 9, i)} {footer}" for i in range(40)),
        *(" ".join(words(14, i, vocabulary=2)) for i in range(40)),
        " ".join(long_text),
        " ".join(apply_random_edits(long_text, 300, 0)),
        "again " * 500,
        "again " * 7,
    ]


@pytest.mark.parametrize(
    "width, threshold, boundary",
    [(4, 0.85, None), (4, 0.85, 0), (5, 0.8, 400), (1, 0.4, 20)],
)
def test_similar_pairs_match_brute_force_for_any_size_boundary(
    spark, texts, monkeypatch, width, threshold, boundary
):
    monkeypatch.setattr(jaccard_join, "SHARD_ENTRIES", 7)
    sets, pairs = brute_force_jaccard_join(texts, width, threshold)
    set_ids = [
        sets.index(shingle_set) if shingle_set else i
        for i, shingle_set in enumerate(sets)
    ]

    result = find_similar_pairs(documents(spark, texts), width, threshold, boundary)

    assert sorted(result.members.collect()) == [
        (i, len(s), set_ids[i]) for i, s in enumerate(sets)
    ]
    expected = [
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in sorted(pairs)
        if (set_ids[a], set_ids[b]) == (a, b)
    ]
    assert sorted(result.links.collect()) == expected


@pytest.mark.parametrize("links_in_task", [0, 1_000_000])
def test_groups_match_connected_components_of_similar_pairs(
    spark, texts, monkeypatch, links_in_task
):
    monkeypatch.setattr(components, "MAX_LINKS_IN_TASK", links_in_task)
    _, pairs = brute_force_jaccard_join(texts, 4, 0.85)
    groups = collect_by_id(find_near_duplicate_groups(documents(spark, texts), 4, 0.85))
    actual = {doc_id: row.component_id for doc_id, row in groups.items()}
    assert actual == reference_components(range(len(texts)), pairs)


def test_threshold_is_inclusive_and_ids_are_deduplicated(spark):
    tokens = [f"w{i}" for i in range(20)]
    rows = [
        (1, " ".join(tokens)),
        (2, " ".join(tokens[:17])),
        (2, " ".join(tokens[:17])),
        (3, " ".join(tokens[4:])),
        (3, None),
        (None, " ".join(tokens)),
    ]
    groups_df = find_near_duplicate_groups(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA), 1, 0.85
    )
    assert sorted(groups_df.collect()) == [(1, 20, 1), (2, 17, 1), (3, 16, 3)]


def test_size_boundary_minimizes_total_cost():
    assert (
        choose_size_boundary([(10, 1, 50), (20, 30, 10), (40, 5, 60), (80, 900, 70)])
        == 40
    )
    assert choose_size_boundary([(10, 9, 1)]) == 0
    assert choose_size_boundary([]) == 0
