"""Pack conversations into prefix trees so that shared leading turns are trained on once.

Conversations are sorted by their turns, which puts a tree's branches in depth-first order. Each
conversation then adds only the turns after its common prefix with the previous one. A token keeps
its position within its own conversation and attends only to its ancestors, so the model sees each
conversation independently.

The sort uses range partitioning to avoid skew: a prefix shared by a third of all conversations is
spread over a third of the tasks. Such a tree is split into several sequences, each with its own
copy of the shared turns.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import islice, takewhile
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tiktoken import Encoding

from tillhouse.llm.batches import (
    rows_to_columns,
    map_batches,
    map_partitions,
    text_or_empty,
)
from tillhouse.llm.byte_pairs import SPLIT_PATTERN, load_encoding, encode_ordinary_text
from tillhouse.llm.chat_template import ChatTemplate

_INTERVAL_FIELDS = "start: int, stop: int"
TREES_SCHEMA = (
    "sequence_id long, input_ids array<int>, position_ids array<int>, loss_mask array<boolean>, "
    f"turns array<struct<{_INTERVAL_FIELDS}, ancestors: array<struct<{_INTERVAL_FIELDS}>>, shared_by: int>>, "
    "conversations array<struct<conv_id: long, last_turn: int>>"
)


@dataclass(frozen=True)
class ChatFormat:
    """Settings for the chat template, ``tiktoken`` rank file, loss mask and sequence limits.

    Loss is computed on the text of ``loss_role`` turns, plus the end marker if ``learn_to_stop``.
    """

    vocabulary: str = "byte_bpe_50k.tiktoken"
    split_pattern: str = SPLIT_PATTERN
    template: ChatTemplate = ChatTemplate()
    loss_role: str = "assistant"
    learn_to_stop: bool = False
    max_tokens: int = 16_384
    max_conversations: int = 4_096

    def encoding(self) -> Encoding:
        """Load the vocabulary, appending the end-of-text token and the template's markers."""
        special_tokens = "<|endoftext|>", *self.template.markers
        return load_encoding(self.vocabulary, special_tokens, self.split_pattern)


class _Turn(NamedTuple):
    said: dict
    ids: list[int]
    loss_mask: list[bool]


@dataclass
class _Tree:
    """Builder for one sequence. ``path`` holds the turn indices of its latest conversation."""

    input_ids: list[int] = field(default_factory=list)
    position_ids: list[int] = field(default_factory=list)
    loss_mask: list[bool] = field(default_factory=list)
    turns: list[dict] = field(default_factory=list)
    conversations: list[tuple[int, int]] = field(default_factory=list)
    path: list[int] = field(default_factory=list)

    def add(self, conv_id: int, turns: list[_Turn], prefix_len: int) -> None:
        del self.path[prefix_len:]
        for turn_idx in self.path:
            self.turns[turn_idx]["shared_by"] += 1
        for turn in turns[prefix_len:]:
            ancestors = (
                _ancestor_intervals(self.turns[self.path[-1]]) if self.path else []
            )
            position = sum(span["stop"] - span["start"] for span in ancestors)
            interval = {
                "start": len(self.input_ids),
                "stop": len(self.input_ids) + len(turn.ids),
            }
            self.path.append(len(self.turns))
            self.turns.append(interval | {"ancestors": ancestors, "shared_by": 1})
            self.input_ids += turn.ids
            self.position_ids += range(position, position + len(turn.ids))
            self.loss_mask += turn.loss_mask
        self.conversations.append((conv_id, self.path[-1]))

    def row(self) -> tuple:
        token_columns = self.input_ids, self.position_ids, self.loss_mask
        return (
            min(self.conversations)[0],
            *token_columns,
            self.turns,
            self.conversations,
        )


def _ancestor_intervals(turn: dict) -> list[dict]:
    """Return the intervals of a turn and its ancestors, merging adjacent ones."""
    ancestors = turn["ancestors"]
    start = turn["start"]
    if ancestors and ancestors[-1]["stop"] == start:
        ancestors, start = ancestors[:-1], ancestors[-1]["start"]
    return [*ancestors, {"start": start, "stop": turn["stop"]}]


def _encode_turn(message: dict, config: ChatFormat, encoding: Encoding) -> _Turn:
    start_id, sep_id, end_id = map(
        encoding.encode_single_token, config.template.markers
    )
    role, text = (
        encode_ordinary_text(encoding, config.template.escape(message[k]))
        for k in ("role", "text")
    )
    has_loss = message["role"] == config.loss_role
    mask = (
        [False] * (len(role) + 2)
        + [has_loss] * len(text)
        + [has_loss and config.learn_to_stop]
    )
    return _Turn(message, [start_id, *role, sep_id, *text, end_id], mask)


def _build_trees(
    conversations: Iterator[dict], config: ChatFormat, encoding: Encoding
) -> Iterator[tuple]:
    tree, turns = _Tree(), []
    for conversation in conversations:
        messages = conversation["said"]
        matches = takewhile(
            lambda pair: pair[0].said == pair[1], zip(turns, messages, strict=False)
        )
        prefix = [turn for turn, _ in matches]
        suffix = [
            _encode_turn(message, config, encoding)
            for message in messages[len(prefix) :]
        ]
        turns, prefix_len = prefix + suffix, len(prefix)
        too_long = (
            suffix
            and len(tree.input_ids) + sum(len(t.ids) for t in suffix)
            > config.max_tokens
        )
        is_full = too_long or len(tree.conversations) >= config.max_conversations
        if tree.conversations and (is_full or not prefix_len):
            yield tree.row()
            tree, prefix_len = _Tree(), 0
        tree.add(conversation["conv_id"], turns, prefix_len)
    if tree.conversations:
        yield tree.row()


def format_chat_trees(turns: DataFrame, config: ChatFormat = ChatFormat()) -> DataFrame:
    """Build ``TREES_SCHEMA`` sequences from ``conv_id``, ``turn``, ``role`` and ``text``.

    A token attends to the ``ancestors`` intervals of its turn, and causally within that turn.
    ``shared_by`` counts the conversations that include a turn, for weighting its loss.
    ``sequence_id`` is the minimum ``conv_id`` in the sequence. Conversations are never truncated:
    one that exceeds ``max_tokens`` produces a longer sequence.

    Rows are ordered by ``turn`` (nulls last), then by role and text; duplicate rows become repeated
    turns. A null role or text is treated as empty. Rows with a null ``conv_id`` are dropped, and
    other columns are ignored.
    """
    encoding = turns.sparkSession.sparkContext.broadcast(config.encoding())

    def build_partition_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        trees = _build_trees(
            (row for b in batches for row in b.to_pylist()), config, encoding.value
        )
        while chunk := list(islice(trees, 64)):
            yield rows_to_columns(chunk, len(chunk[0]))

    message = F.struct(
        text_or_empty("role").alias("role"), text_or_empty("text").alias("text")
    )
    sorted_turns = F.sort_array(
        F.collect_list(F.struct(F.isnull("turn"), "turn", message.alias("said")))
    )
    conversations = (
        turns.where(F.col("conv_id").isNotNull())
        .groupBy(F.col("conv_id").cast("long").alias("conv_id"))
        .agg(sorted_turns["said"].alias("said"))
        .withColumn("path", F.transform("said", lambda turn: F.xxhash64(turn)))
        .repartitionByRange("path", "conv_id")
        .sortWithinPartitions("path", "conv_id")
        .drop("path")
    )
    return map_partitions(conversations, build_partition_trees, TREES_SCHEMA)


def _decode_trees(
    template: ChatTemplate, encoding: Broadcast, batch: pa.RecordBatch
) -> list:
    decode = encoding.value.decode
    decoded_rows = []
    for row, tree in enumerate(
        batch.select(["sequence_id", "turns", "conversations"]).to_pylist()
    ):
        all_ids, mask = (
            np.asarray(batch[name][row].values) for name in ("input_ids", "loss_mask")
        )
        for conversation in tree["conversations"]:
            visible_spans = _ancestor_intervals(
                tree["turns"][conversation["last_turn"]]
            )
            indices = np.concatenate(
                [np.arange(span["start"], span["stop"]) for span in visible_spans]
            )
            ids = all_ids[indices].tolist()
            loss_spans = np.flatnonzero(
                np.diff(mask[indices], prepend=False, append=False)
            ).reshape(-1, 2)
            loss_text = "".join(
                template.unescape(decode(ids[start:stop])) for start, stop in loss_spans
            )
            text = decode(ids)
            keys = conversation["conv_id"], tree["sequence_id"]
            decoded_rows.append((*keys, text, template.parse(text), loss_text))
    return rows_to_columns(decoded_rows, 5)


def read_chat_trees(trees: DataFrame, config: ChatFormat = ChatFormat()) -> DataFrame:
    """Decode each conversation as the model sees it, from the tokens its last turn attends to.

    Each row has ``conv_id``, ``sequence_id``, the ``formatted`` text, the ``turns`` parsed from it,
    and ``loss_text``, the unescaped text selected by the loss mask.
    """
    encoding = trees.sparkSession.sparkContext.broadcast(config.encoding())
    return map_batches(
        trees.select("sequence_id", "input_ids", "loss_mask", "turns", "conversations"),
        partial(_decode_trees, config.template, encoding),
        "conv_id long, sequence_id long, formatted string, "
        "turns array<struct<role: string, text: string>>, loss_text string",
    )
