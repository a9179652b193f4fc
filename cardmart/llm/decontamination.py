"""Benchmark contamination detection using winnowing (Schleimer, Wilkerson and Aiken, 2003).

The fingerprint of a span of words is its k-gram with the lowest hash. Identical spans have
identical fingerprints and adjacent spans usually share one, so a text retains under a third of its
k-grams with no false negatives. Each fingerprint that a document shares with the benchmark is a
candidate match, which is extended to the full window and verified word for word. The
implementation uses only built-in Spark functions.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardmart.functions.binding import let
from cardmart.llm.corpus import materialize, select_unique_texts, join_details
from cardmart.operators.joins import broadcast_if_small

# Matches runs of digits, ASCII letters and non-ASCII characters.
WORD_PATTERN = r"[\p{Alnum}\P{ASCII}]+"


def tokenize_words(text: Column | str) -> Column:
    """Split a text into words, lowercasing only the ASCII letters A-Z."""
    text = F.coalesce(text, F.lit(""))
    # On pure ASCII text, lower() is equivalent to translate() and many times faster.
    lowercased = F.when(
        F.octet_length(text) == F.length(text), F.lower(text)
    ).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    return F.regexp_extract_all(lowercased, F.lit(WORD_PATTERN), 0)


def find_benchmark_matches(
    documents: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5
) -> DataFrame:
    """Find every occurrence in the documents of a benchmark item's (``item_id``, ``text``) windows.

    A window is ``window`` consecutive words of an item, or the whole item if it is shorter. The
    result has ``doc_id``, ``item_id``, and the zero-based ``start`` and ``length`` of the match in
    words. ``gram`` is the k-gram size for fingerprints; it affects performance but not the result.

    Null and empty texts have no words and match nothing. Documents with a null id are dropped,
    and duplicate ids keep the lexicographically greatest text.
    """
    return _match_windows(select_unique_texts(documents), benchmark, window, gram)


def summarize_contamination(
    documents: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5
) -> DataFrame:
    """Aggregate ``find_benchmark_matches`` per document, including documents with no matches.

    The result has ``doc_id``, ``n_words``, ``n_hit`` (the number of words covered by any match)
    and the sorted ``item_ids`` of the matched items.
    """
    texts = select_unique_texts(documents)
    matched_positions = F.sequence("start", F.col("start") + F.col("length") - 1)
    match_stats = (
        _match_windows(texts, benchmark, window, gram)
        .groupBy("doc_id")
        .agg(
            F.size(F.array_distinct(F.flatten(F.collect_set(matched_positions)))).alias(
                "n_hit"
            ),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
    )
    n_words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD_PATTERN))
    word_counts = texts.select("doc_id", n_words.cast("long").alias("n_words"))
    return word_counts.join(match_stats, "doc_id", "left").withColumns(
        {
            "n_hit": F.coalesce("n_hit", F.lit(0)).cast("long"),
            "item_ids": F.coalesce("item_ids", F.array()),
        }
    )


def winnow(words: Column, span: int, gram: int) -> Column:
    """Return the ``position`` and ``fingerprint`` of the lowest-hash k-gram in every ``span`` words.

    Ties go to the leftmost k-gram, so the selection depends only on the words inside the span.
    """
    gram = min(gram, span)

    def kgram_at(position: Column) -> list[Column]:
        return [words[position + offset] for offset in range(gram)]

    def sort_key_at(position: Column) -> Column:
        return F.shiftleft(F.hash(*kgram_at(position)).cast("long"), 32) + position

    def select_min_keys(sort_keys: Column) -> Column:
        def min_key_from(start: Column) -> Column:
            return F.least(
                *(sort_keys[start + offset] for offset in range(span - gram + 1))
            )

        return F.array_distinct(
            F.transform(_window_start_positions(words, span), min_key_from)
        )

    def fingerprint_at(position: Column) -> Column:
        kgram_hash = F.xxhash64(*kgram_at(position))
        return F.struct(position.alias("position"), kgram_hash.alias("fingerprint"))

    positions = _window_start_positions(words, gram)
    if span > gram:
        min_keys = let(F.transform(positions, sort_key_at), select_min_keys)
        positions = F.transform(
            min_keys, lambda sort_key: sort_key.bitwiseAND(2**31 - 1).cast("int")
        )
    return F.transform(positions, fingerprint_at)


def _match_windows(
    texts: DataFrame, benchmark: DataFrame, window: int, gram: int
) -> DataFrame:
    windows = materialize(_build_item_windows(benchmark, window))
    spans = [span for (span,) in windows.select("span").distinct().collect()] or [
        window
    ]

    def compute_fingerprints(words: Column) -> Column:
        return F.concat(*(winnow(words, span, gram) for span in spans))

    def add_phrase(words: Column, candidate: Column) -> Column:
        return candidate.withField(
            "phrase",
            _extract_phrase(words, candidate["start"], candidate["length"], window),
        )

    def extract_candidate_phrases(words: Column) -> Column:
        in_bounds = F.filter(
            "places",
            lambda candidate: candidate["start"] + candidate["length"] <= F.size(words),
        )
        return F.transform(in_bounds, lambda candidate: add_phrase(words, candidate))

    fingerprint_index = broadcast_if_small(
        materialize(_fingerprint_windows(windows, spans, gram))
    )
    candidates = materialize(
        texts.select(
            "doc_id", F.inline(let(tokenize_words("text"), compute_fingerprints))
        )
        .join(fingerprint_index, "fingerprint")
        .select(
            "doc_id", (F.col("position") - F.col("offset")).alias("start"), "length"
        )
        .filter("start >= 0")
    )
    texts_with_candidates = join_details(texts, candidates, "places").withColumn(
        "places", F.array_distinct("places")
    )
    return (
        texts_with_candidates.select(
            "doc_id", F.inline(let(tokenize_words("text"), extract_candidate_phrases))
        )
        .join(broadcast_if_small(windows.select("phrase", "item_id")), "phrase")
        .select("doc_id", "item_id", "start", "length")
    )


def _build_item_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return each item window as a ``phrase``, with the ``span`` of leading words to fingerprint.

    Documents are winnowed once per distinct span, so short items are bucketed into a few spans,
    each half the previous one, instead of using one span per length.
    """

    def extract_windows(words: Column) -> Column:
        length = F.least(F.size(words), F.lit(window))
        starts = _window_start_positions(words, F.greatest(length, F.lit(1)))
        return F.transform(
            starts, lambda start: _extract_phrase(words, start, length, window)
        )

    length = F.size(F.split("phrase", " "))
    spans = F.array(*(F.lit(window >> shift) for shift in range(window.bit_length())))
    return (
        benchmark.select(
            "item_id",
            F.explode(let(tokenize_words("text"), extract_windows)).alias("phrase"),
        )
        .distinct()
        .withColumns(
            {"length": length, "span": F.filter(spans, lambda span: span <= length)[0]}
        )
    )


def _fingerprint_windows(windows: DataFrame, spans: list[int], gram: int) -> DataFrame:
    """Build a distinct index of ``fingerprint``, its ``offset`` in the window and window ``length``."""

    def first_fingerprint(words: Column) -> Column:
        span_cases = (
            F.when(F.col("span") == span, winnow(words, span, gram)[0])
            for span in spans
        )
        return F.coalesce(*span_cases)

    fingerprints = windows.select(
        "length", let(F.split("phrase", " "), first_fingerprint).alias("chosen")
    )
    return fingerprints.selectExpr(
        "chosen.fingerprint", "chosen.position AS offset", "length"
    ).distinct()


def _window_start_positions(words: Column, length: Column | int) -> Column:
    """Return the zero-based start position of every sliding window of ``length`` words."""
    last_start = F.size(words) - length
    return F.when(last_start >= 0, F.sequence(F.lit(0), last_start)).otherwise(
        F.array()
    )


def _extract_phrase(
    words: Column, start: Column, length: Column, max_length: int
) -> Column:
    return F.concat_ws(
        " ", *(F.when(length > i, words[start + i]) for i in range(max_length))
    )
