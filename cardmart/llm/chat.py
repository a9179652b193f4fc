"""Chat templating and tokenization, with a loss mask that selects the assistant's text.

Each conversation is rendered in full and encoded once, so its tokens match what a model would see.
The tokenizer returns the character offsets of each token. Token offsets and turn spans are both
sorted, so two binary searches per turn locate its tokens.

A turn is ``<|im_start|>role<|im_sep|>text<|im_end|>``. Each marker is a special token, so no token
can cross a text boundary. Inside roles and texts, ``<|`` is escaped as ``<\\|``, and an existing
``<\\|`` gets one more backslash, which prevents special token injection.
"""

from __future__ import annotations

import hashlib
import itertools
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from cardmart.llm.corpus import materialize
from cardmart.operators.joins import broadcast_if_small
from cardmart.operators.ordering import add_running_columns
from cardmart.sources.files import Location

START, SEPARATOR, END = MARKERS = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
TRAINED_ROLE = "assistant"
DEFAULT_TOKENIZER = "byte_bpe_50k.json"
ROWS_PER_BATCH = 64

EXAMPLE_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "part": pa.int64(),
        "formatted": pa.string(),
        "token_ids": pa.list_(pa.int32()),
        "loss_mask": pa.list_(pa.bool_()),
    }
)
DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "n_tokens": pa.int64(),
    }
)

_TURN_PATTERN = re.compile("(.*?)".join(map(re.escape, MARKERS)), re.DOTALL)


def escape(text: str) -> str:
    return re.sub(r"<(\\*\|)", r"<\\\1", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*\|)", r"<\1", text)


class ChatFormat:
    """A chat template and its tokenizer. Missing markers are added as special tokens.

    ``tokenizer_path`` points to a ``tokenizers`` JSON file. It defaults to ``DEFAULT_TOKENIZER`` in
    the directory given by the ``TOKENIZER_DIR`` environment variable.
    """

    def __init__(self, spark: SparkSession, tokenizer_path: str | None = None):
        if tokenizer_path is None:
            tokenizer = Tokenizer.from_file(
                os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
            )
        else:
            tokenizer = Tokenizer.from_str(Location(spark, tokenizer_path).read_text())
        for token in tokenizer.get_added_tokens_decoder().values():
            if token.special and not token.content.startswith("<|"):
                raise ValueError(
                    f"The template cannot escape the special token {token.content}."
                )
        tokenizer.add_special_tokens(list(MARKERS))
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.post_processor = None
        self._tokenizer = spark.sparkContext.broadcast(tokenizer)

    def format(
        self, turns: DataFrame, train_on_end: bool = False, part_chars: int = 500_000
    ) -> DataFrame:
        """Convert turns (``conv_id``, ``turn``, ``role``, ``text``) to ``EXAMPLE_SCHEMA`` rows.

        Rows are ordered by ``turn``, nulls last, with ties broken by role and text. Duplicate rows
        are kept as repeated turns. A null role or text is treated as empty, and all rows with a
        null ``conv_id`` form one conversation.

        Args:
            train_on_end: Also include the end marker of assistant turns in the loss mask.
            part_chars: Conversations with more characters than this, which would exceed any model's
                context window, are split into several rows at turn boundaries. Concatenating the
                rows in ``part`` order gives exactly the unsplit result.
        """
        broadcast_tokenizer = self._tokenizer

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            examples = (
                row
                | _build_example(row["turns"], broadcast_tokenizer.value, train_on_end)
                for row in _rows(batches)
            )
            yield from _to_record_batches(examples, EXAMPLE_SCHEMA)

        entry = F.struct(
            F.isnull("turn").alias("is_unnumbered"),
            "turn",
            *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")),
        )
        entries = turns.select(F.col("conv_id").cast("long"), entry.alias("entry"))
        return (
            _assign_conversation_parts(entries, part_chars)
            .groupBy("conv_id", "part")
            .agg(F.sort_array(F.collect_list("entry")).alias("turns"))
            .mapInArrow(encode_batches, from_arrow_schema(EXAMPLE_SCHEMA))
        )

    def audit(self, examples: DataFrame) -> DataFrame:
        """Decode the tokens and return one ``DIGEST_SCHEMA`` row per conversation.

        ``turns_sha256`` hashes the role, a newline, the text and a newline for every turn.
        ``loss_chars`` and ``loss_sha256`` cover the unescaped text selected by the loss mask.
        Reconciling them with the source verifies that encoding is lossless and the mask is exact.
        """
        broadcast_tokenizer = self._tokenizer

        def digest_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            conversations = itertools.groupby(
                _rows(batches), lambda row: row["conv_id"]
            )
            digests = (
                {"conv_id": conv_id} | _compute_digest(parts, broadcast_tokenizer.value)
                for conv_id, parts in conversations
            )
            yield from _to_record_batches(digests, DIGEST_SCHEMA)

        sorted_examples = examples.repartition("conv_id").sortWithinPartitions(
            "conv_id", "part"
        )
        return sorted_examples.mapInArrow(
            digest_batches, from_arrow_schema(DIGEST_SCHEMA)
        )


def mask_spans(token_spans: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Return a mask of the tokens that overlap ``spans``. Both inputs are sorted (start, end) rows."""
    mask = np.zeros(len(token_spans), bool)
    spans = spans[spans[:, 0] < spans[:, 1]]
    starts = np.searchsorted(token_spans[:, 1], spans[:, 0], side="right")
    stops = np.searchsorted(token_spans[:, 0], spans[:, 1], side="left")
    for start, stop in zip(starts, stops):
        mask[start:stop] = True
    return mask


def _assign_conversation_parts(entries: DataFrame, part_chars: int) -> DataFrame:
    """Add a ``part`` number that splits oversized conversations. All others get part 0."""
    turn_chars = F.length("entry.role") + F.length("entry.text") + len("".join(MARKERS))
    lengths = entries.groupBy(F.col("conv_id").alias("long_id")).agg(
        F.sum(turn_chars).alias("chars")
    )
    oversized_ids = materialize(
        lengths.where(F.col("chars") > part_chars).select("long_id")
    )
    if oversized_ids.isEmpty():
        return entries.withColumn("part", F.lit(0).cast("long"))

    oversized_ids = broadcast_if_small(oversized_ids)
    join_condition = F.col("conv_id").eqNullSafe(F.col("long_id"))
    with_offsets = add_running_columns(
        entries.join(oversized_ids, join_condition, "left_semi"),
        ["conv_id"],
        ["entry"],
        {"end": turn_chars},
    )
    split_entries = with_offsets.select(
        "conv_id",
        "entry",
        F.floor((F.col("end") - turn_chars) / part_chars).alias("part"),
    )
    return split_entries.union(
        entries.join(oversized_ids, join_condition, "left_anti").withColumn(
            "part", F.lit(0)
        )
    )


def _build_example(turns: list[dict], tokenizer: Tokenizer, train_on_end: bool) -> dict:
    segments = []
    for turn in turns:
        segments += [
            f"{START}{escape(turn['role'])}{SEPARATOR}",
            escape(turn["text"]),
            END,
        ]
    end_offsets = np.cumsum([len(segment) for segment in segments]).reshape(-1, 3)
    is_trained = [turn["role"] == TRAINED_ROLE for turn in turns]
    loss_spans = end_offsets[is_trained][:, [0, 2 if train_on_end else 1]]

    formatted = "".join(segments)
    encoding = tokenizer.encode(formatted, add_special_tokens=False)
    return {
        "formatted": formatted,
        "token_ids": np.array(encoding.ids, np.int32),
        "loss_mask": mask_spans(np.array(encoding.offsets), loss_spans),
    }


def _compute_digest(parts: Iterable[dict], tokenizer: Tokenizer) -> dict:
    counts = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars", "n_tokens"), 0)
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    for part in parts:
        token_ids = part["token_ids"]
        counts["formatted_chars"] += len(part["formatted"])
        counts["n_tokens"] += len(token_ids)
        for role, text in _TURN_PATTERN.findall(
            tokenizer.decode(token_ids, skip_special_tokens=False)
        ):
            counts["n_turns"] += 1
            turns_hash.update(f"{unescape(role)}\n{unescape(text)}\n".encode())
        mask_boundaries = np.flatnonzero(
            np.diff(part["loss_mask"], prepend=False, append=False)
        )
        for start, stop in mask_boundaries.reshape(-1, 2):
            text = unescape(tokenizer.decode(token_ids[start:stop]))
            counts["loss_chars"] += len(text)
            loss_hash.update(text.encode())
    return counts | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from (row.as_py() for row in batch.to_struct_array())


def _to_record_batches(
    rows: Iterator[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    while chunk := list(itertools.islice(rows, ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk, schema)
