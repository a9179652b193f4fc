"""Detect license texts and notices in documents using only built-in Spark functions.

Texts are tokenized into shingles: word bigrams, ignoring case and punctuation. A license is a
small part of a document, so MinHash signatures are computed over short overlapping windows. A
document window that shares an LSH band with a template window makes that template a candidate and
gives its estimated start position in the document. The candidate is accepted if that passage
contains enough of the template's shingles.
"""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardmart.functions.binding import let
from cardmart.llm.corpus import (
    materialize,
    materialize_narrow,
    select_unique_texts,
    join_details,
)
from cardmart.operators.joins import MAX_BROADCAST_ROWS, broadcast_if_small
from cardmart.operators.reshape import union_all

WORD_PATTERN = r"[\p{L}\p{N}]+"
ROWS_PER_BAND = 3
WORDS_PER_BUCKET = 64


class ShingleWindowSpec(NamedTuple):
    """Sliding windows of ``width`` shingles, starting at every ``stride``-th word of a document.

    A window should still match a template window when up to ``changes`` of its shingles differ.
    """

    width: int
    stride: int
    changes: int

    def bands(self, recall: float) -> int:
        """Return the minimum band count for matching windows to collide at the given ``recall``."""
        similarity = (self.width - self.changes) / (self.width + self.changes)
        band_miss_prob = 1 - similarity**ROWS_PER_BAND
        return math.ceil(math.log(1 - recall, band_miss_prob)) if band_miss_prob else 1

    def suffice(self, length: Column, num_changed: Column) -> Column:
        """Check that ``length`` shingles contain a matching window wherever the changes occur."""
        num_disjoint_windows = F.floor((length - self.stride + 1) / self.width)
        return num_changed < num_disjoint_windows * (self.changes + 1)


WIDE_WINDOWS = ShingleWindowSpec(width=6, stride=3, changes=1)
NARROW_WINDOWS = ShingleWindowSpec(width=2, stride=1, changes=0)


def find_license_matches(
    documents: DataFrame,
    templates: DataFrame,
    containment: float = 0.8,
    recall: float = 0.999,
) -> DataFrame:
    """Return the licenses found in each document, one row per document and license.

    The result has ``doc_id``, ``license``, the measured ``containment``, and the ``start`` and
    ``end`` of the match as 0-based word offsets. When several templates match the same passage,
    such as two versions of a license, the closest is kept; ties are all reported. A license
    suppressed in one passage is still reported if it is the best match for another.

    Args:
        documents: Null and empty texts match nothing. Documents with a null id are dropped, and
            duplicate ids are resolved by keeping the greatest text.
        templates: ``license`` and ``text``. Rows with a null or fewer than three words are ignored.
        containment: Minimum fraction of a template's distinct shingles that a passage must contain.
        recall: Minimum probability of retrieving a template whose word substitutions stay within
            that threshold. A verbatim passage is always retrieved.
    """
    texts = select_unique_texts(documents)
    templates = materialize(_prepare_templates(templates, containment))
    wide_bands = _build_lsh_bands(WIDE_WINDOWS, recall)
    narrow_bands = _build_lsh_bands(NARROW_WINDOWS, recall)
    index = materialize(
        _compute_band_keys(
            _explode_word_positions(templates),
            F.when(F.col("is_wide"), wide_bands).otherwise(narrow_bands),
        )
        .filter("position + width <= length")
        .selectExpr(
            "key",
            "template",
            "slack",
            "length",
            "position AS offset",
            "slice(upcoming, 1, width) AS window",
        )
    )

    is_wide_start = F.col("position") % WIDE_WINDOWS.stride == 0
    document_bands = F.when(
        is_wide_start, F.concat(wide_bands, narrow_bands)
    ).otherwise(narrow_bands)
    # Round the estimated template start so that hits from the same passage can be deduplicated.
    template_start = F.floor(
        (F.col("position") - F.col("offset")) / F.col("slack")
    ) * F.col("slack")
    candidates = (
        _compute_band_keys(
            _filter_candidate_windows(_explode_word_positions(texts), index),
            document_bands,
        )
        .join(broadcast_if_small(index), "key")
        # Drop false positives: a single common bigram can cause a band collision by chance.
        .filter(F.size(F.array_except("window", "upcoming")) <= F.col("changes"))
        .select(
            "doc_id",
            "template",
            F.greatest(template_start - F.col("slack"), F.lit(0))
            .cast("int")
            .alias("first"),
            (F.col("length") + 3 * F.col("slack")).cast("int").alias("reach"),
        )
    )
    verified = _verified(texts, materialize(candidates.distinct()), templates)
    return _select_best_matches(verified.filter(F.col("containment") >= containment))


def _tokenize_words(text_col: str) -> Column:
    return F.regexp_extract_all(
        F.lower(F.coalesce(text_col, F.lit(""))), F.lit(WORD_PATTERN), 0
    )


def _build_shingles(text_col: str, combine) -> Column:
    """Apply ``combine`` to each pair of adjacent words."""

    def build_bigrams(words: Column) -> Column:
        count = F.greatest(F.size(words) - 1, F.lit(0))
        return F.zip_with(F.slice(words, 1, count), F.slice(words, 2, count), combine)

    return let(_tokenize_words(text_col), build_bigrams)


def _concat_bigram(first: Column, second: Column) -> Column:
    return F.concat_ws(" ", first, second)


def _hash_bigram(first: Column, second: Column) -> Column:
    return F.xxhash64(first, second)


def _prepare_templates(templates: DataFrame, containment: float) -> DataFrame:
    length = F.size("shingles")
    max_changed = F.floor(length * (1 - containment) + 1e-9)
    return (
        templates.select("license", "text")
        .dropna()
        .distinct()
        .withColumn("shingles", _build_shingles("text", _concat_bigram))
        .filter(length >= NARROW_WINDOWS.width)
        .select(
            F.xxhash64("license", "text").alias("template"),
            "license",
            "text",
            F.array_distinct("shingles").alias("wanted"),
            length.alias("length"),
            (max_changed + 1).alias("slack"),
            WIDE_WINDOWS.suffice(length, max_changed).alias("is_wide"),
        )
    )


def _build_lsh_bands(spec: ShingleWindowSpec, recall: float) -> Column:
    """Build one struct per LSH band, with the window ``width``, ``changes`` and hash salts."""

    def build_band(band_index: int) -> Column:
        salt_keys = (f"{spec.width} {band_index} {row}" for row in range(ROWS_PER_BAND))
        salts = (
            F.xxhash64(F.lit(key)).alias(f"salt{row}")
            for row, key in enumerate(salt_keys)
        )
        spec_fields = F.lit(spec.width).alias("width"), F.lit(spec.changes).alias(
            "changes"
        )
        return F.struct(*spec_fields, *salts)

    return F.array(*map(build_band, range(spec.bands(recall))))


def _explode_word_positions(texts: DataFrame) -> DataFrame:
    """Return one row per word ``position``, with the next shingle hashes in ``upcoming``."""
    shifts = range(WIDE_WINDOWS.width)

    def build_sliding_windows(shingles: Column) -> Column:
        return F.arrays_zip(
            *(F.slice(shingles, shift + 1, F.size(shingles)) for shift in shifts)
        )

    positions = F.posexplode(
        let(_build_shingles("text", _hash_bigram), build_sliding_windows)
    )
    exploded = texts.select("*", positions.alias("position", "upcoming")).drop("text")
    return exploded.withColumn(
        "upcoming", F.array(*(F.col("upcoming")[str(shift)] for shift in shifts))
    )


def _filter_candidate_windows(positions: DataFrame, index: DataFrame) -> DataFrame:
    """Drop windows whose leading shingles are in no template, as they differ too much to match."""
    template_shingles = broadcast_if_small(
        materialize(index.select(F.explode("window")).distinct())
    )
    lookup_cols = [f"known{offset}" for offset in range(WIDE_WINDOWS.changes + 1)]
    for offset, name in enumerate(lookup_cols):
        positions = positions.join(
            template_shingles.toDF(name),
            F.col("upcoming")[offset] == F.col(name),
            "left",
        )
    return positions.filter(F.coalesce(*lookup_cols).isNotNull())


def _compute_band_keys(positions: DataFrame, bands: Column) -> DataFrame:
    """Return one row per position and band, with the LSH ``key`` of the window at that position."""

    def min_hash(salt: str) -> Column:
        salted = (
            F.col("upcoming")[i].bitwiseXOR(F.col(salt))
            for i in range(WIDE_WINDOWS.width)
        )
        return F.least(
            *(
                F.when(F.col("width") > i, F.xxhash64(value))
                for i, value in enumerate(salted)
            )
        )

    key = F.xxhash64(*(min_hash(f"salt{row}") for row in range(ROWS_PER_BAND)))
    return positions.select("*", F.inline(bands)).withColumn("key", key)


def _verified(
    texts: DataFrame, candidates: DataFrame, templates: DataFrame
) -> DataFrame:
    """Compute the template containment and match span of each candidate passage.

    A passage may start inside a similar text that precedes it, so it is trimmed to the template's
    opening words if that loses no matched shingle. Among equally close matches, a short one that
    starts at those words has a better ``fit`` than one that spans two texts.
    """
    template_shingles = templates.select("template", "license", "wanted")
    if (templates.agg(F.sum("length")).first()[0] or 0) <= MAX_BROADCAST_ROWS:
        template_shingles = F.broadcast(template_shingles)

    def get_word_offset(shingle: Column) -> Column:
        return F.col("first") + F.array_position("passage", shingle) - 1

    def slice_passage_from(offset: Column) -> Column:
        return F.slice("passage", offset + 1, F.col("reach"))

    def get_opening_offset(shingle: Column, offset: Column) -> Column:
        keeps_all_matches = (
            F.size(F.array_except("found", slice_passage_from(offset))) == 0
        )
        return F.when(
            (shingle == F.try_element_at("found", F.lit(1))) & keeps_all_matches, offset
        )

    num_matched = F.size("found")
    num_expected = F.size("wanted")
    trim_offset = F.coalesce("opening", F.lit(0))
    start = get_word_offset(F.try_element_at("found", F.lit(1)))
    end = get_word_offset(F.try_element_at("found", F.lit(-1))) + 2
    fit = F.struct(
        (num_matched - (num_expected - num_matched)).alias("closeness"),
        F.isnotnull("opening").alias("opens"),
        (start - end).alias("brevity"),
    )
    return (
        join_details(texts, candidates, "candidates")
        .select(
            "doc_id",
            "candidates",
            _build_shingles("text", _concat_bigram).alias("shingles"),
        )
        .select("doc_id", "shingles", F.inline_outer("candidates"))
        .withColumn("passage", F.slice("shingles", F.col("first") + 1, F.col("reach")))
        .drop("shingles")
        .join(template_shingles, "template")
        .withColumn("found", F.array_intersect("wanted", "passage"))
        .withColumn("opening", F.array_max(F.transform("passage", get_opening_offset)))
        .withColumns(
            {
                "first": F.col("first") + trim_offset,
                "passage": slice_passage_from(trim_offset),
            }
        )
        .withColumn("found", F.array_intersect("passage", "wanted"))
        .select(
            "doc_id",
            "license",
            (num_matched / num_expected).alias("containment"),
            fit.alias("fit"),
            start.alias("start"),
            end.alias("end"),
        )
    )


def _select_best_matches(matches: DataFrame) -> DataFrame:
    """Return the best match per document and license after non-maximum suppression.

    A suppressed match must not suppress others, since it may extend into an adjacent passage.
    Matches are therefore selected iteratively, and each pass resolves at least the best remaining
    fit in every document.
    """
    selected = []
    pending = materialize_narrow(matches.distinct())
    while not selected or not pending.isEmpty():
        selected.append(
            materialize_narrow(
                pending.subtract(_find_suppressed_matches(pending, by=pending))
            )
        )
        resolved = selected[-1].union(
            _find_suppressed_matches(pending, by=selected[-1])
        )
        pending = materialize_narrow(pending.subtract(resolved))

    match = F.struct("containment", "start", "end")
    rank = F.struct("fit", "containment", -F.col("start"), "end")
    best = (
        union_all(selected)
        .groupBy("doc_id", "license")
        .agg(F.max_by(match, rank).alias("match"))
    )
    return best.select("doc_id", "license", "match.*")


def _find_suppressed_matches(matches: DataFrame, by: DataFrame) -> DataFrame:
    """Return matches overlapped by a closer match, or a same-license one with a better ``fit``."""
    bucket_bounds = (
        F.floor(offset / WORDS_PER_BUCKET)
        for offset in (F.col("start"), F.col("end") - 1)
    )
    bucket = F.explode(F.sequence(*bucket_bounds)).alias("bucket")
    is_suppressed = F.expr(
        "other.doc_id = one.doc_id AND other.bucket = one.bucket"
        " AND other.start < one.end AND one.start < other.end AND other.fit > one.fit"
        " AND (other.license = one.license OR other.fit.closeness > one.fit.closeness)"
    )
    left = matches.select("*", bucket).alias("one")
    right = by.select("*", bucket).alias("other")
    return left.join(right, is_suppressed, "left_semi").drop("bucket")
