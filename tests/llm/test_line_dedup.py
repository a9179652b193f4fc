import random
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from cardmart.llm import line_dedup
from cardmart.llm.line_dedup import remove_repeated_blocks, find_repeated_blocks
from cardmart.llm.patience import align
from tests.llm.corpora import DOCUMENT_SCHEMA, collect_by_id, documents, random_text


def cut(spark, texts, **options):
    rows = collect_by_id(
        remove_repeated_blocks(documents(spark, texts), **options).select("document.*")
    )
    return [rows[i].text for i in range(len(texts))]


def all_line_spans(lines):
    return [(i, j) for i in range(len(lines)) for j in range(i + 1, len(lines) + 1)]


def find_duplicate_lines(texts, predicate):
    """Return (doc_id, line_no) pairs for blocks seen in earlier documents that pass ``predicate``."""
    duplicates, seen = set(), set()
    for doc_id, lines in enumerate(texts):
        for i, j in all_line_spans(lines):
            if tuple(lines[i:j]) in seen and predicate(lines[i:j], lines):
                duplicates.update((doc_id, line_no) for line_no in range(i, j))
        seen.update(tuple(lines[i:j]) for i, j in all_line_spans(lines))
    return duplicates


@given(st.lists(st.integers(0, 9)), st.lists(st.integers(0, 9)))
def test_align_pairs_equal_items_in_order(left, right):
    pairs = sorted(align(left, right).items())
    assert all(left[i] == right[j] for i, j in pairs)
    assert all(j < next_j for (_, j), (_, next_j) in zip(pairs, pairs[1:]))


def test_align_anchors_on_unique_items_and_fills_gaps():
    assert align("x}a}}b}y", "z}}a}}b}") == {1: 2, 2: 3, 3: 4, 4: 5, 5: 6, 6: 7}
    assert align("cab", "abc") == {1: 0, 2: 1}


def test_keeps_long_line_only_in_earliest_document(spark):
    rng = random.Random(0)
    pool = [random_text(14, seed) for seed in range(150)]
    weights = [1 / (rank + 1) for rank in range(150)]
    texts = [rng.choices(pool, weights, k=rng.randrange(1, 12)) for _ in range(120)]
    expected, seen = [], set()
    for lines in texts:
        expected.append("\n".join(line for line in lines if line not in seen))
        seen.update(lines)
    assert cut(spark, ["\n".join(lines) for lines in texts]) == expected


def test_removes_short_lines_only_when_block_meets_min_length(spark):
    short_lines = [f"line number {i} of a verse" for i in range(4)]
    texts = [
        "\n".join(["Title", *short_lines, "The end"]),
        "\n".join(
            ["Title", "own words", short_lines[0], "more own words", short_lines[2]]
        ),
        "\n".join(
            [
                "before",
                f"  {short_lines[1]}\r",
                "",
                short_lines[2],
                short_lines[3],
                "",
                "after",
            ]
        ),
        "\n".join(reversed(short_lines)),
        "\n".join([*short_lines, "between", *short_lines]),
    ]
    assert cut(spark, texts) == [*texts[:2], "before\n\nafter", texts[3], "between"]


def test_removes_block_of_short_lines_shared_by_many_documents(spark):
    footer = "\n".join(f"footer part {i}" for i in range(20))
    texts = [f"own text {i}\n{footer}" for i in range(60)]
    assert cut(spark, texts) == [texts[0], *(f"own text {i}" for i in range(1, 60))]


def test_handles_null_blank_and_very_long_texts(spark):
    lines = [
        f"this is line {i} of a text with a very large number of lines"
        for i in range(30_000)
    ]
    texts = [
        None,
        "",
        "\n \n",
        None,
        "\n".join(lines),
        "\n".join(["new", *reversed(lines)]),
    ]
    assert cut(spark, texts) == [*texts[:5], "new"]


def test_blocks_report_source_document_and_duplicate_rows_do_not_self_match(spark):
    line = random_text(20, 0)
    rows = [(5, line), (5, line), (9, f"x\n{line}"), (None, line)]
    assert find_repeated_blocks(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA)
    ).collect() == [(9, 1, 1, 5)]


def test_removes_block_of_short_lines_across_section_boundaries(spark):
    shared_block = [f"verse {i}" for i in range(8)]
    first_prefix, second_prefix = (
        [f"{name} {i}" for i in range(size)] for name, size in (("a", 397), ("b", 195))
    )
    texts = [
        "\n".join(first_prefix + shared_block),
        "\n".join(second_prefix + shared_block),
    ]
    assert cut(spark, texts) == [texts[0], "\n".join(second_prefix)]


@pytest.mark.parametrize("section_lines", [4, 200])
def test_finds_all_long_blocks_when_earliest_document_has_lines_reordered(
    spark, monkeypatch, section_lines
):
    monkeypatch.setattr(line_dedup, "SECTION_LINES", section_lines)
    passage = [random_text(5, seed) for seed in range(12)]
    rng = random.Random(0)
    pool = ["x" * size for size in (1, 4, 9, 16, 24, 25, 26, 49, 50, 70)]
    texts = [passage[::-1], *[passage] * 12]
    texts += [rng.choices(pool, k=rng.randrange(1, 15)) for _ in range(80)]

    actual = set()
    blocks_df = find_repeated_blocks(
        documents(spark, ["\n".join(lines) for lines in texts])
    )
    for doc_id, first, last, earlier_id in blocks_df.collect():
        block, earlier_lines = texts[doc_id][first : last + 1], texts[earlier_id]
        assert earlier_id < doc_id and any(
            earlier_lines[i:j] == block for i, j in all_line_spans(earlier_lines)
        )
        if len("".join(block)) >= 50:
            actual.update((doc_id, line_no) for line_no in range(first, last + 1))
    assert actual == find_duplicate_lines(
        texts, lambda block, _: len("".join(block)) >= 50
    )


def test_removes_short_line_with_high_document_frequency(spark):
    bodies = [f"own text {i}" + "\nSummary" * (i < 8) for i in range(9)]
    texts = [f"Share this\n{text}\nShare this" for text in bodies]
    assert cut(spark, texts) == [texts[0], *bodies[1:]]


def test_empties_short_document_contained_in_earlier_document(spark):
    texts = ["b\nx\na\ny\na\nb\nc", "a\n\n b", "c\na", "Hello", "Hello", "Hello\nthere"]
    assert cut(spark, texts) == [texts[0], "", "c\na", "Hello", "", "Hello\nthere"]


def test_removed_lines_match_brute_force(spark):
    rng = random.Random(1)
    pool = [
        f"{index}".ljust(rng.choice((3, 10, 25, 40, 60)), "x") for index in range(150)
    ]
    weights = [1 / (rank + 1) for rank in range(150)]
    texts = [rng.choices(pool, weights, k=rng.randrange(1, 9)) for _ in range(100)]
    for lines in texts[:]:
        i, j = rng.choice(all_line_spans(lines))
        texts.append(lines[i:j] + rng.sample(pool, rng.randrange(2)))
    doc_freq = Counter(line for lines in texts for line in set(lines))

    def is_removable(block, lines):
        return (
            len("".join(block)) >= 50
            or block == lines
            or all(doc_freq[x] > 8 for x in block)
        )

    duplicates = find_duplicate_lines(texts, is_removable)
    assert cut(spark, ["\n".join(lines) for lines in texts]) == [
        "\n".join(
            line
            for line_no, line in enumerate(lines)
            if (doc_id, line_no) not in duplicates
        )
        for doc_id, lines in enumerate(texts)
    ]
