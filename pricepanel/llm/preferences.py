"""Format pairs of chosen and rejected conversations for preference training.

The common prefix of turns is the prompt, which is rendered and tokenized once. The remaining turns on each side form
a completion, with a loss mask that is 1 for assistant tokens.
"""

import base64
import re
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_position,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat,
    floor,
    greatest,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from pricepanel.session import broadcast_value
from pricepanel.storage.scratch import materialize

SIDES = "chosen", "rejected"
# Pre-tokenization pattern for byte-level BPE.
BYTE_BPE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# BPE merging is quadratic in word length, so runs longer than this are tokenized in chunks.
_LONG_RUN = re.compile(r"(\S{2048}|\s{2048})")


@dataclass(frozen=True)
class ChatTemplate:
    """Template that formats each turn as ``start``, role, newline, text, ``end`` and newline."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    trained_role: str = "assistant"

    def render(self, turns: Column) -> Column:
        """Render an array of turns as a single string."""

        def render_turn(turn: Column) -> Column:
            return concat(
                lit(self.start),
                turn["role"],
                lit("\n"),
                turn["text"],
                lit(f"{self.end}\n"),
            )

        return array_join(transform(turns, render_turn), "")


@dataclass(frozen=True)
class ChatTokenizer:
    """Byte-level BPE tokenizer with the template's start and end markers as special tokens."""

    encoding: tiktoken.Encoding
    template: ChatTemplate

    @classmethod
    def load(
        cls,
        path: str,
        template: ChatTemplate = ChatTemplate(),
        pattern: str = BYTE_BPE_PATTERN,
    ) -> "ChatTokenizer":
        """Load BPE ranks from a ``.tiktoken`` file. The file is only needed on the driver."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        special_tokens = {
            template.start: max(ranks.values()) + 1,
            template.end: max(ranks.values()) + 2,
        }
        return cls(
            tiktoken.Encoding(
                "chat",
                pat_str=pattern,
                mergeable_ranks=ranks,
                special_tokens=special_tokens,
            ),
            template,
        )

    def _plain(self, text: str) -> list[int]:
        chunks = _LONG_RUN.split(text) if len(text) > 2048 else [text]
        return [
            token for chunk in chunks for token in self.encoding.encode_ordinary(chunk)
        ]

    def encode(self, turns: list[dict]) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and the loss mask for the rendered turns. Markers in turn text are encoded as plain text."""
        start_id, end_id = map(
            self.encoding.encode_single_token, (self.template.start, self.template.end)
        )
        ids, mask, newline_ids = [], [], self._plain("\n")
        for turn in turns:
            header = [start_id, *self._plain(turn["role"]), *newline_ids]
            body = [*self._plain(turn["text"]), end_id]
            ids += header + body + newline_ids
            mask += (
                [0] * len(header)
                + [turn["role"] == self.template.trained_role] * len(body)
                + [0] * len(newline_ids)
            )
        return np.array(ids, np.int32), np.array(mask, np.int8)


def split_pairs(turns: DataFrame, part_turns: int = 512) -> DataFrame:
    """Split each pair at the end of its longest common prefix of turns.

    ``turns`` has ``pair_id``, ``side`` (one of ``SIDES``), ``turn`` (the turn number), ``role`` and ``text``. Turns
    match on number, role and text. Returns ``pair_id``, ``part`` and the arrays ``prompt``, ``chosen`` and
    ``rejected``. Each row covers ``part_turns`` turn numbers. Longer conversations are split into consecutive parts
    whose arrays concatenate in order, so no conversation has to fit in a single task.
    """
    role = coalesce("role", lit("unknown"))
    text = coalesce("text", lit(""))
    turn = struct("turn", role.alias("role"), text.alias("text"))
    side_aggs = (
        sort_array(collect_set(when(col("side") == side, turn))).alias(side)
        for side in SIDES
    )
    part = floor(greatest("turn", lit(0)) / part_turns).alias("part")
    valid_turns = turns.select("pair_id", "side", "turn", "role", "text").filter(
        col("side").isin(*SIDES)
    )
    paired_turns = (
        valid_turns.dropna(subset="pair_id").groupBy("pair_id", part).agg(*side_aggs)
    )

    turn_matches = zip_with(
        "chosen", "rejected", lambda chosen, rejected: chosen.eqNullSafe(rejected)
    )
    prefix_length = col("common")
    completions = {side: F.slice(side, prefix_length + 1, size(side)) for side in SIDES}
    parts = paired_turns.withColumn(
        "common",
        array_position(array_append(turn_matches, False), False).cast("int") - 1,
    )
    parts = materialize(
        parts.withColumns(
            {"prompt": F.slice("chosen", 1, prefix_length), **completions}
        ),
        "conversation-parts",
    )

    divergence_points = (
        parts.filter(size("chosen") + size("rejected") > 0)
        .groupBy("pair_id")
        .agg(F.min("part").alias("fork"))
    )
    continuations = parts.filter(col("part") > 0).join(
        materialize(divergence_points, "forks"), "pair_id", "left"
    )
    # After the conversations diverge, any matching turns belong to the completions rather than the prompt.
    completion_prefix = when(col("part") > col("fork"), col("prompt")).otherwise(
        array()
    )
    prompt = when(col("part") > col("fork"), array()).otherwise(col("prompt"))
    continuations = continuations.withColumns(
        {"prompt": prompt, **{side: concat(completion_prefix, side) for side in SIDES}}
    ).drop("fork")
    return (
        parts.filter(col("part") == 0)
        .unionByName(continuations)
        .select("pair_id", "part", "prompt", *SIDES)
    )


def _tokens(turns: Column, tokenizer: Broadcast) -> Column:
    @arrow_udf("struct<ids: array<int>, mask: array<tinyint>>")
    def tokenize(conversations: pa.Array) -> pa.Array:
        ids, masks = zip(
            *(
                tokenizer.value.encode(conversation.as_py())
                for conversation in conversations
            )
        )
        columns = [
            pa.array(ids, pa.list_(pa.int32())),
            pa.array(masks, pa.list_(pa.int8())),
        ]
        return pa.StructArray.from_arrays(columns, ["ids", "mask"])

    return tokenize(turns)


def format_preferences(
    turns: DataFrame, tokenizer: ChatTokenizer, part_turns: int = 512
) -> DataFrame:
    """Render and tokenize the pairs in ``turns``. See :func:`split_pairs` for the input schema and how parts are split.

    Returns ``pair_id``, ``part``, ``prompt_turns``, the texts ``prompt``, ``chosen`` and ``rejected``, their ``*_ids``,
    and ``chosen_mask`` and ``rejected_mask``. Concatenating the prompt and a completion reproduces that side's text
    and tokens exactly, without truncation. Masks are 1 for the assistant's text and its end marker.

    Identical sides produce empty completions, and a missing side produces an empty prompt. Null text becomes empty and
    a null role becomes ``unknown``. Null turn numbers sort first, rows are deduplicated, and distinct turns with the
    same number are all kept, sorted by role and text. Rows with a null pair id or an invalid side are dropped. Other
    columns are ignored, and empty input returns no rows.
    """
    broadcast_tokenizer = broadcast_value(turns.sparkSession, tokenizer)
    text_cols = "prompt", *SIDES
    pairs = split_pairs(turns, part_turns).withColumns(
        {
            f"{name}_tokens": _tokens(col(name), broadcast_tokenizer)
            for name in text_cols
        }
    )
    return pairs.select(
        "pair_id",
        "part",
        size("prompt").alias("prompt_turns"),
        *(tokenizer.template.render(col(name)).alias(name) for name in text_cols),
        *(col(f"{name}_tokens.ids").alias(f"{name}_ids") for name in text_cols),
        *(col(f"{side}_tokens.mask").alias(f"{side}_mask") for side in SIDES),
    )
