"""Line-level deduplication: remove blocks of lines that already appear in an earlier document.

Documents that share a rare line are paired, each pair is aligned with patience diff, and the common
blocks are removed from the later document. A frequent line would generate too many pairs, so each
document containing it is paired only with the earliest one. That finds every long line, but a short
line may have different neighbours in the earliest document. The shortest runs of lines that form a
block are therefore also looked up by hash, which finds every repeated block in linear work.

A small block may match by chance, so it is kept unless it is the whole document. A line that
appears in many documents is boilerplate and is removed regardless of its length.

Pairs carry only the hashes of shared lines, and no text is shuffled until the blocks are removed.
Very long documents are aligned section by section to avoid replicating the whole document for
every pair.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cardmart.functions.binding import let
from cardmart.llm.corpus import (
    deduplicate_by_key,
    materialize,
    materialize_narrow,
    join_details,
)
from cardmart.llm.patience import align
from cardmart.operators.reshape import union_all

SECTION_LINES = 200
BLOCK_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "first_line": "int32",
        "last_line": "int32",
        "earlier_id": "int64",
    }
)

Line = dict[str, int]


def find_repeated_blocks(
    documents: DataFrame, min_chars: int = 50, max_doc_freq: int = 8
) -> DataFrame:
    """Return the blocks of each document that also appear in one with a lower ``doc_id``.

    The result has ``doc_id``, ``first_line`` and ``last_line`` (0-based) and ``earlier_id``. Blocks
    may overlap, and a long block may be split across rows. Lines are compared by 64-bit hash after
    trimming whitespace. Blank lines neither match nor interrupt a block.

    Args:
        documents: Null and empty texts have no lines. Documents with a null id are dropped, and
            duplicate ids are resolved by keeping the greatest text.
        min_chars: Minimum size of a block of rare lines. Smaller blocks are treated as chance
            matches unless they are the whole document. Any block of this size is found in every
            document that contains it except the earliest.
        max_doc_freq: Maximum document frequency of a rare line. Each document containing a rare
            line is paired with all earlier ones that contain it. A more frequent line is a block
            by itself, however short, in every document that contains it except the earliest.
    """
    return _blocks(
        deduplicate_by_key(documents.select("doc_id", "text")), min_chars, max_doc_freq
    ).distinct()


def remove_repeated_blocks(
    documents: DataFrame, min_chars: int = 50, max_doc_freq: int = 8
) -> DataFrame:
    """Remove the blocks reported by ``find_repeated_blocks``.

    Returns a ``document`` struct and ``n_lines_removed``. The struct keeps all input columns, with
    the remaining lines in ``text``: unchanged if nothing was removed, empty for a full duplicate.
    """
    documents = deduplicate_by_key(documents)
    blocks = _blocks(documents.select("doc_id", "text"), min_chars, max_doc_freq)
    line_numbers = F.explode(F.sequence("first_line", "last_line")).alias("line")
    lines_to_remove = materialize_narrow(
        blocks.select("doc_id", line_numbers).distinct()
    )

    def join_remaining_lines(lines: Column) -> Column:
        remaining_numbers = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), F.col("cuts.line")
        )
        return F.array_join(
            F.transform(remaining_numbers, lambda number: lines[number]), "\n"
        )

    text = F.col("document.text")
    is_unchanged = F.isnull("cuts")
    deduplicated_text = F.when(is_unchanged, text).otherwise(
        let(F.split(text, "\n"), join_remaining_lines)
    )
    packed = documents.select("doc_id", F.struct("*").alias("document"))
    return join_details(packed, lines_to_remove, "cuts", "left").select(
        F.col("document").withField("text", deduplicated_text).alias("document"),
        F.when(is_unchanged, 0)
        .otherwise(F.size("cuts"))
        .cast("long")
        .alias("n_lines_removed"),
    )


def find_common_blocks(
    later: list[Line], earlier: list[Line], min_chars: int
) -> Iterator[tuple[int, int]]:
    """Yield the first and last line number of each block in ``later`` that is also in ``earlier``.

    A diff cannot match a moved or repeated block. An unaligned line therefore extends the adjacent
    block if possible, and otherwise starts a new block at its first occurrence in ``earlier``.
    """
    later_hashes, earlier_hashes = (
        [line["hash"] for line in lines] for lines in (later, earlier)
    )
    alignment = align(later_hashes, earlier_hashes)
    first_idx_by_hash = {
        line_hash: idx for idx, line_hash in reversed(list(enumerate(earlier_hashes)))
    }

    def can_extend(later_idx: int, earlier_idx: int, step: int) -> bool:
        """Check that the lines ``step`` away from a matched pair are adjacent to it and equal."""
        sides = (later, later_idx), (earlier, earlier_idx)
        return (
            all(
                0 <= idx + step < len(lines)
                and lines[idx + step]["rank"] == lines[idx]["rank"] + step
                for lines, idx in sides
            )
            and later_hashes[later_idx + step] == earlier_hashes[earlier_idx + step]
        )

    later_idx = prev_block_end = 0
    while later_idx < len(later_hashes):
        earlier_idx = alignment.get(
            later_idx, first_idx_by_hash.get(later_hashes[later_idx])
        )
        first = last = later_idx
        if earlier_idx is not None:
            while first > prev_block_end and can_extend(
                first, earlier_idx + first - later_idx, -1
            ):
                first -= 1
            while can_extend(last, earlier_idx + last - later_idx, 1):
                last += 1
            if sum(line["chars"] for line in later[first : last + 1]) >= min_chars:
                yield later[first]["number"], later[last]["number"]
                prev_block_end = last + 1
        later_idx = last + 1


def _blocks(texts: DataFrame, min_chars: int, max_doc_freq: int) -> DataFrame:
    lines = materialize(_explode_lines(texts)).withColumn(
        "section", _section_key(F.floor(F.col("rank") / SECTION_LINES))
    )
    postings = lines.groupBy("hash", "doc_id").agg(
        F.min("section.number").alias("number")
    )
    line_stats = postings.groupBy("hash").agg(
        F.count("*").alias("holders"),
        F.min(_section_key(F.col("number"))).alias("earliest"),
    )
    shared_lines = materialize_narrow(
        lines.join(materialize_narrow(line_stats.where("holders > 1")), "hash")
    )

    # Any min_chars lines are long enough to form a block, so a wider margin would add nothing.
    section_lines = materialize_narrow(
        _collect_section_lines(shared_lines, margin=min_chars)
    )
    aligned_blocks = (
        _find_candidate_section_pairs(shared_lines, max_doc_freq)
        .join(section_lines.toDF("later", "later_lines"), "later")
        .join(section_lines.toDF("earlier", "earlier_lines"), "earlier")
        # Repartition to avoid skew: the earliest document with a frequent line is in many pairs.
        .repartition("later", "earlier")
        .mapInArrow(
            lambda batches: _align_pairs(batches, min_chars),
            from_arrow_schema(BLOCK_SCHEMA),
        )
    )
    runs = _find_repeated_runs(
        materialize_narrow(_build_line_runs(section_lines, min_chars))
    )
    is_long = F.col("chars") >= min_chars
    doc_sizes = lines.groupBy("doc_id").agg(F.sum("chars").alias("chars"))
    short_duplicates = runs.join(
        materialize_narrow(doc_sizes.where(~is_long)), ["doc_id", "chars"], "left_semi"
    )
    block_dfs = (
        aligned_blocks,
        runs.where(is_long),
        short_duplicates,
        _find_boilerplate_blocks(shared_lines, max_doc_freq),
    )
    return union_all([blocks.select(BLOCK_SCHEMA.names) for blocks in block_dfs])


def _find_boilerplate_blocks(shared_lines: DataFrame, max_doc_freq: int) -> DataFrame:
    """Return a block for each line in over ``max_doc_freq`` documents, except in the earliest."""
    boilerplate = shared_lines.where(
        (F.col("holders") > max_doc_freq) & (F.col("earliest.doc_id") < F.col("doc_id"))
    )
    return boilerplate.select("doc_id", "number", "number", "earliest.doc_id").toDF(
        *BLOCK_SCHEMA.names
    )


def _align_pairs(
    batches: Iterator[pa.RecordBatch], min_chars: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        records = []
        for pair in (row.as_py() for row in batch.to_struct_array()):
            for block in find_common_blocks(
                pair["later_lines"], pair["earlier_lines"], min_chars
            ):
                values = pair["later"]["doc_id"], *block, pair["earlier"]["doc_id"]
                records.append(dict(zip(BLOCK_SCHEMA.names, values)))
        yield pa.RecordBatch.from_pylist(records, BLOCK_SCHEMA)


def _section_key(number: Column) -> Column:
    return F.struct("doc_id", number.alias("number"))


def _collect_section_lines(shared_lines: DataFrame, margin: int) -> DataFrame:
    """Collect each section's shared lines in order, plus those within ``margin`` lines of it."""
    first, last = (
        F.floor((F.col("rank") + offset) / SECTION_LINES)
        for offset in (-margin, margin)
    )
    exploded = shared_lines.withColumn(
        "near", F.explode(F.sequence(F.greatest(first, F.lit(0)), last))
    )
    line = F.struct("number", "rank", "hash", "chars")
    return exploded.groupBy(_section_key(F.col("near")).alias("section")).agg(
        F.sort_array(F.collect_list(line)).alias("lines")
    )


def _explode_lines(texts: DataFrame) -> DataFrame:
    """Return one row per non-blank line, with its ``number``, ``rank``, ``hash`` and ``chars``.

    ``rank`` is the line's index among the non-blank lines of its document.
    """

    def build_line_struct(line: Column, number: Column) -> Column:
        trimmed = F.btrim(line, F.lit(" \t\r\f\v"))
        return F.struct(
            number.alias("number"),
            F.xxhash64(trimmed).alias("hash"),
            F.length(trimmed).alias("chars"),
        )

    non_blank = F.filter(
        F.transform(F.split("text", "\n"), build_line_struct),
        lambda line: line["chars"] > 0,
    )
    ranked = texts.select(
        F.col("doc_id").cast("long"), F.posexplode(non_blank).alias("rank", "line")
    )
    return ranked.select("doc_id", "rank", "line.*")


def _find_candidate_section_pairs(
    shared_lines: DataFrame, max_doc_freq: int
) -> DataFrame:
    """Return the ``later`` and ``earlier`` sections to align.

    Each occurrence of a shared line generates fewer than ``max_doc_freq`` pairs.
    """
    is_rare = F.col("holders") <= max_doc_freq
    rare_lines = shared_lines.where(is_rare)
    postings = rare_lines.groupBy("hash", "doc_id").agg(
        F.min("section").alias("earlier")
    )
    rare_line_pairs = rare_lines.join(postings, "hash").select("section", "earlier")
    pairs = rare_line_pairs.union(
        shared_lines.where(~is_rare).select("section", "earliest")
    )
    return (
        pairs.toDF("later", "earlier").where("earlier.doc_id < later.doc_id").distinct()
    )


def _build_line_runs(section_lines: DataFrame, min_chars: int) -> DataFrame:
    """Compute ``key`` and ``chars`` for runs of shared lines that start or end at a short line.

    A run stops as soon as it reaches ``min_chars``. Both directions are needed to cover a block,
    since its last lines may be too short to start a run of their own. Every prefix of a run is
    also hashed, since a short document may duplicate just that prefix.
    """
    lines = section_lines.select(
        "section", F.posexplode("lines").alias("place", "line")
    ).select(
        "section", "line.*", (F.col("line.rank") - F.col("place")).alias("stretch")
    )
    contiguous_window = Window.partitionBy("section", "stretch")
    max_offset = max(min_chars - 1, 0)
    lines = lines.withColumn(
        "end", F.sum("chars").over(contiguous_window.orderBy("rank"))
    )

    def collect_lines(frame: WindowSpec) -> Column:
        return F.collect_list(F.struct("number", "hash", "chars")).over(frame)

    def summarize_run(run: Column) -> Column:
        return F.struct(
            F.xxhash64(run["hash"]).alias("key"),
            F.array_min(run["number"]).alias("first_line"),
            F.array_max(run["number"]).alias("last_line"),
            F.aggregate(
                run["chars"], F.lit(0), lambda total, chars: total + chars
            ).alias("chars"),
        )

    forward_frame = contiguous_window.orderBy(
        F.col("end") - F.col("chars")
    ).rangeBetween(0, max_offset)
    backward_frame = contiguous_window.orderBy("end").rangeBetween(-max_offset, 0)
    lines = lines.withColumns(
        {"ahead": collect_lines(forward_frame), "behind": collect_lines(backward_frame)}
    )
    prefixes = F.transform("ahead", lambda _, idx: F.slice("ahead", 1, idx + 1))
    runs = F.transform(F.concat(prefixes, F.array("behind")), summarize_run)
    return lines.where(F.col("chars") < min_chars).select(
        "section.doc_id", F.inline(runs)
    )


def _find_repeated_runs(runs: DataFrame) -> DataFrame:
    """Return the materialized runs seen in an earlier document, the earliest as ``earlier_id``."""
    doc_id_bounds = runs.groupBy("key").agg(
        F.min("doc_id").alias("earlier_id"), F.max("doc_id").alias("latest_id")
    )
    first_occurrences = materialize_narrow(
        doc_id_bounds.where("earlier_id < latest_id").drop("latest_id")
    )
    return runs.join(first_occurrences, "key").where("earlier_id < doc_id")
