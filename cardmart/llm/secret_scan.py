"""Detect credentials in text using only built-in Spark functions.

A high-recall regex extracts candidates: any value after ``=`` or ``:``, and any long token that is
not a plain word. A random forest trained on manually labelled findings then removes the false
positives. Its features are the candidate's length, character class transitions, dictionary word
coverage, document path and surrounding words.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardmart.functions.binding import let
from cardmart.llm.corpus import deduplicate_by_key, materialize
from cardmart.llm.forest import fit_forest
from cardmart.operators.joins import broadcast_if_small

_TOKEN_CHAR = "[A-Za-z0-9+/_-]"
_ASSIGNED_VALUE_PATTERN = r"""(?<=[:=] ?["']?)(?![a-z]{0,16}+:?//)[^\s"',;]{6,}+"""
_LONG_TOKEN_PATTERN = (
    rf"(?={_TOKEN_CHAR}{{16}})(?![A-Za-z][a-z]*+(?!{_TOKEN_CHAR})){_TOKEN_CHAR}++=?=?"
)
CANDIDATE_PATTERN = (
    f"(?<!{_TOKEN_CHAR})(?:{_ASSIGNED_VALUE_PATTERN}|{_LONG_TOKEN_PATTERN})"
)
# Matches a word within a camelCase, snake_case or UPPERCASE identifier.
WORD_PIECE_PATTERN = "[A-Z]?[a-z]{2,}|[A-Z]{3,}(?![a-z])"
CONTEXT_CHARS = 48

# Keywords that indicate a credential, and keywords that indicate a false positive.
SECRET_KEYWORD_PATTERN = "passw|passphrase|pwd|secret|token|credential|bearer|auth|key"
BENIGN_KEYWORD_PATTERN = "checksum|commit|digest|etag|hash|md5|revision|sha[0-9]|uuid|version|(?<![a-z])id(?![a-z])"
PLACEHOLDER_KEYWORD_PATTERN = (
    "changeme|dummy|example|fake|placeholder|redacted|sample|xxxx|your"
)
SAMPLE_PATH_PATTERN = r"(^|[/_.-])(docs?|examples?|fixtures?|readme|samples?|tests?)([/_.-]|$)|\.(lock|md|sum)$"
CONFIG_PATH_PATTERN = (
    r"config|credential|secret|settings|\.(cfg|env|ini|pem|properties|tf|toml|ya?ml)$"
)


@dataclass(frozen=True)
class SecretScanner:
    """A trained classifier: the ``forest`` as a SQL expression and its training ``dictionary``."""

    forest: str
    dictionary: DataFrame

    def score(self, findings: DataFrame) -> DataFrame:
        """Add a ``score`` column to findings (``value``, ``before``, ``after``, ``path``)."""
        features_df = _add_features(findings.drop("score"), self.dictionary)
        return features_df.select("finding.*", F.expr(self.forest).alias("score"))

    def scan(
        self, documents: DataFrame, path_col: str | None = None, cutoff: float = 0.5
    ) -> DataFrame:
        """Return the ``doc_id``, ``start`` (0-based), ``length`` and ``score`` of each secret.

        Secret values are not returned. ``path_col`` optionally names the column with each
        document's path. Null and empty texts yield no secrets. Documents with a null id are
        dropped, and duplicate ids are resolved by keeping the greatest text.
        """
        scored = self.score(candidates(documents, path_col))
        spans = scored.select(
            "doc_id", "start", F.length("value").alias("length"), "score"
        )
        return materialize(spans).filter(F.col("score") >= cutoff)


def train_scanner(
    findings: DataFrame,
    dictionary: DataFrame,
    num_trees: int = 24,
    max_depth: int = 9,
    max_findings: int = 50_000,
) -> SecretScanner:
    """Train on findings (``value``, ``before``, ``after``, ``path``) labelled by ``is_secret``.

    Findings with a null value or label are ignored; if none remain, the scanner reports every
    candidate. The forest is fitted on at most ``max_findings`` rows, sampled by hash.
    ``dictionary`` is a materialized table with one lowercase ``word`` per row.
    """
    label = F.col("is_secret").cast("int").alias("label")
    labelled = findings.select("value", "before", "after", "path", label)
    labelled = labelled.dropna(subset=["value", "label"])
    sample = materialize(
        labelled.orderBy(F.xxhash64(*labelled.columns)).limit(max_findings)
    )
    if sample.isEmpty():
        return SecretScanner("1D", dictionary)
    # Bootstrap sampling depends on row order, so sort the bounded sample to make it deterministic.
    training_df = (
        _add_features(sample, dictionary).coalesce(1).sortWithinPartitions("finding")
    )
    training_df = materialize(training_df.select("finding.label", *_features()))
    return SecretScanner(
        fit_forest(training_df, list(_features()), "label", num_trees, max_depth),
        dictionary,
    )


def build_corpus_dictionary(documents: DataFrame, size: int = 50_000) -> DataFrame:
    """Return the ``size`` most frequent words of three or more ASCII letters in the corpus."""
    words = F.regexp_extract_all(
        "text", F.lit(r"(?<!\S)[A-Za-z][a-z]{2,}+(?![^\s.,;:!?])"), 0
    )
    counts = (
        documents.select(F.explode(words)).groupBy(F.lower("col").alias("word")).count()
    )
    return materialize(
        counts.orderBy(F.desc("count"), "word").limit(size).select("word")
    )


def candidates(documents: DataFrame, path_col: str | None = None) -> DataFrame:
    """Extract each ``CANDIDATE_PATTERN`` match with its surrounding context.

    The result has ``doc_id``, ``start``, ``value``, ``before``, ``after`` and ``path``.
    """
    docs_with_path = documents.select(
        "doc_id", "text", (F.col(path_col) if path_col else F.lit("")).alias("path")
    )

    def add_context(values: Column, gaps: Column) -> Column:
        def build_candidate(value: Column, idx: Column) -> Column:
            # Include the previous match: a long name is both a candidate and context for its value.
            preceding = F.concat_ws("", F.get(values, idx - 1), gaps[idx])
            return F.struct(
                idx.alias("number"),
                (F.length(gaps[idx]) + F.length(value)).alias("advance"),
                value.alias("value"),
                F.right(preceding, F.lit(CONTEXT_CHARS)).alias("before"),
                F.left(gaps[idx + 1], F.lit(CONTEXT_CHARS)).alias("after"),
            )

        return F.transform(values, build_candidate)

    def build_candidates(values: Column) -> Column:
        gaps = F.split("text", CANDIDATE_PATTERN)
        return F.when(
            F.size(values) > 0, let(gaps, lambda gaps: add_context(values, gaps))
        )

    matches = F.inline(
        let(F.regexp_extract_all("text", F.lit(CANDIDATE_PATTERN), 0), build_candidates)
    )
    end = F.sum("advance").over(Window.partitionBy("doc_id").orderBy("number"))
    return (
        deduplicate_by_key(docs_with_path)
        .select("doc_id", "path", matches)
        .select(
            "doc_id",
            (end - F.length("value")).alias("start"),
            "value",
            "before",
            "after",
            "path",
        )
    )


def _features() -> dict[str, Column]:
    value, before, after, path = (
        F.coalesce(f"finding.{name}", F.lit(""))
        for name in ("value", "before", "after", "path")
    )
    length = F.greatest(F.length(value), F.lit(1))

    def match_ratio(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern)) / length

    def has_match(text: Column, pattern: str) -> Column:
        return text.rlike(f"(?i){pattern}").cast("int")

    return {
        "value_length": length,
        "digits": match_ratio("[0-9]"),
        "capitals": match_ratio("[A-Z]"),
        "hex_digits": match_ratio("[0-9a-fA-F]"),
        "symbols": match_ratio("[^A-Za-z0-9]"),
        "case_changes": match_ratio("[a-z](?=[A-Z])|[A-Z](?=[a-z])"),
        "digit_changes": match_ratio("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])"),
        "symbol_changes": match_ratio(
            "[A-Za-z0-9](?=[^A-Za-z0-9])|[^A-Za-z0-9](?=[A-Za-z0-9])"
        ),
        "consonant_pairs": match_ratio("(?i)[b-df-hj-np-tv-z](?=[b-df-hj-np-tv-z])"),
        "repeats": match_ratio(r"(.)(?=\1)"),
        "dictionary_coverage": F.col("covered") / length,
        "is_placeholder": has_match(value, rf"{PLACEHOLDER_KEYWORD_PATTERN}|^[$<{{%]"),
        "is_sample_path": has_match(path, SAMPLE_PATH_PATTERN),
        "is_config_path": has_match(path, CONFIG_PATH_PATTERN),
        "is_assigned": has_match(before, r"""[:=] ?["']?$"""),
        "is_named_secret": has_match(
            before, rf"({SECRET_KEYWORD_PATTERN})\w*\W*$|://\w+:$"
        ),
        "is_named_harmless": has_match(before, rf"({BENIGN_KEYWORD_PATTERN})\w*\W*$"),
        "is_near_sample_word": has_match(
            F.concat_ws(" ", before, after), PLACEHOLDER_KEYWORD_PATTERN
        ),
    }


def _add_features(findings: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Pack each row into a ``finding`` struct and add its feature columns."""
    packed = findings.select(F.struct("*").alias("finding"))
    pieces = F.posexplode_outer(
        F.regexp_extract_all("finding.value", F.lit(WORD_PIECE_PATTERN), 0)
    )
    # Keep the struct only on the first word piece, since a long value explodes into many rows.
    finding_if_first = F.when(
        F.coalesce("place", F.lit(0)) == 0, F.col("finding")
    ).alias("finding")
    words = broadcast_if_small(dictionary.select("word"))
    covered_chars = F.coalesce(F.sum(F.length("word")), F.lit(0)) / F.count("finding")
    return (
        packed.withColumn("key", F.xxhash64("finding"))
        .select("key", "finding", pieces.alias("place", "piece"))
        .select("key", finding_if_first, "piece")
        .join(words, F.lower("piece") == F.col("word"), "left")
        .groupBy("key")
        .agg(F.collect_list("finding").alias("copies"), covered_chars.alias("covered"))
        .select(F.explode("copies").alias("finding"), "covered")
        .withColumns(_features())
    )
