"""Format conversations as prefix trees so that shared prefix turns are trained on only once.

Conversations are sorted in depth-first order of the global prefix tree. Each one appends only the
turns after its common prefix with the previous conversation, so trees are built in a streaming pass.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from tillroll.llm.chat_order import sort_depth_first
from tillroll.llm.chat_template import ChatTemplate, TurnTokens, chat_template
from tillroll.llm.workers import prepare_workers

_TOKENS_PER_BATCH = 500_000
_INTERVAL_FIELDS = {"start": pa.int32(), "end": pa.int32()}
_MEMBER_FIELDS = dict.fromkeys(("conv_id", "part", "last_part"), pa.int64())
_NODE_FIELDS = _INTERVAL_FIELDS | {
    "parent": pa.int32(),
    "ancestors": pa.list_(pa.struct(_INTERVAL_FIELDS)),
    "n_conversations": pa.int32(),
}
_SEQUENCE_SCHEMA = pa.schema(
    {
        "token_ids": pa.list_(pa.int32()),
        "position_ids": pa.list_(pa.int32()),
        "loss_mask": pa.list_(pa.bool_()),
        "nodes": pa.list_(pa.struct(_NODE_FIELDS)),
        "conversations": pa.list_(
            pa.struct(_MEMBER_FIELDS | {"last_node": pa.int32()})
        ),
    }
)
_TURN_FIELDS = dict.fromkeys(("role", "text", "loss_text"), pa.string()) | {
    "formatted_chars": pa.int64()
}
_PART_SCHEMA = pa.schema(_MEMBER_FIELDS | {"turns": pa.list_(pa.struct(_TURN_FIELDS))})


def format_chat_trees(
    turns: DataFrame,
    tokenizer: str,
    max_tokens: int = 16_384,
    max_conversations: int = 1024,
    turns_per_part: int = 4096,
    train_on_eot: bool = False,
) -> DataFrame:
    """Merge rows of `conv_id`, `turn`, `role` and `text` into one training sequence per tree.

    - `token_ids`: the tokens of each turn in the tree, once each, in depth-first order
    - `position_ids`: each token's position within the conversations that contain it
    - `loss_mask`: true for assistant text, and for its end-of-turn marker if `train_on_eot` is set
    - `nodes`: for each turn, its `start` and `end`, its `parent` node (-1 for the root), the
      intervals of its `ancestors`, and the `n_conversations` that contain it, to be used as its loss
      weight. A token attends to the ancestor intervals, and causally within its own node.
    - `conversations`: each conversation's `conv_id`, `part`, `last_part` for that id, and `last_node`

    A tree that exceeds `max_tokens` or `max_conversations`, or crosses a partition boundary,
    continues in a new sequence that repeats the shared prefix. Nothing is truncated: an oversized
    conversation gets its own sequence. Conversations are split into parts of `turns_per_part` turns
    and each `part` is formatted independently, so a very long conversation need not fit in one row.

    A null role or text is treated as empty, and null is a valid `conv_id`. Null turn numbers sort
    first, ties are broken by role and text, and duplicate rows become repeated turns. Other columns
    are ignored, and empty input yields no sequences. `tokenizer` is a byte-level tokenizer definition.
    """
    prepare_workers(turns.sparkSession)

    def build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, n_tokens, tree = [], 0, _Tree()
        for metadata, messages, tokens in _tokenize_conversations(
            batches, chat_template(tokenizer), train_on_eot
        ):
            if tree.members and not tree.takes(
                messages, tokens, max_tokens, max_conversations
            ):
                rows.append(tree.as_row())
                n_tokens, tree = n_tokens + tree.n_tokens, _Tree()
            tree.add(metadata, messages, tokens)
            if n_tokens >= _TOKENS_PER_BATCH:
                yield pa.RecordBatch.from_pylist(rows, _SEQUENCE_SCHEMA)
                rows, n_tokens = [], 0
        if tree.members:
            yield pa.RecordBatch.from_pylist([*rows, tree.as_row()], _SEQUENCE_SCHEMA)

    sorted_turns = sort_depth_first(turns, turns_per_part)
    return sorted_turns.mapInArrow(build_trees, from_arrow_schema(_SEQUENCE_SCHEMA))


def read_chat_trees(sequences: DataFrame, tokenizer: str) -> DataFrame:
    """Decode the output of `format_chat_trees` back into conversations, one row per part.

    Each row has `conv_id`, `part`, `last_part` and the ordered `turns`. In addition to `role` and
    `text`, each turn has `loss_text`, the unescaped text selected by the loss mask, and
    `formatted_chars`, its length after applying the template.
    """
    prepare_workers(sequences.sparkSession)

    def read_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        template = chat_template(tokenizer)
        rows = []
        n_chars = 0
        for batch in batches:
            for sequence in batch.to_struct_array():
                for row in _decode_parts(sequence, template):
                    rows.append(row)
                    n_chars += sum(turn["formatted_chars"] for turn in row["turns"])
                    if n_chars >= _TOKENS_PER_BATCH:
                        yield pa.RecordBatch.from_pylist(rows, _PART_SCHEMA)
                        rows, n_chars = [], 0
        yield pa.RecordBatch.from_pylist(rows, _PART_SCHEMA)

    projected = sequences.select("token_ids", "loss_mask", "nodes", "conversations")
    return projected.mapInArrow(read_trees, from_arrow_schema(_PART_SCHEMA))


@dataclass
class _Node:
    number: int
    said: tuple[str, str]
    tokens: TurnTokens
    start: int
    parent: int = -1
    ancestors: list[tuple[int, int]] = field(default_factory=list)
    n_conversations: int = 0

    @property
    def end(self) -> int:
        return self.start + len(self.tokens.ids)

    def lineage(self) -> list[tuple[int, int]]:
        """Return the token intervals of this node and its ancestors, merging adjacent ones."""
        if self.ancestors and self.ancestors[-1][1] == self.start:
            return [*self.ancestors[:-1], (self.ancestors[-1][0], self.end)]
        return [*self.ancestors, (self.start, self.end)]

    def position_ids(self) -> np.ndarray:
        offset = sum(end - start for start, end in self.ancestors)
        return np.arange(offset, offset + len(self.tokens.ids), dtype=np.int32)


class _Tree:
    """Builder for one training sequence. Conversations must be added in depth-first order."""

    def __init__(self):
        self.members: list[dict] = []
        self.n_tokens = 0
        self._nodes: list[_Node] = []
        self._branch: list[_Node] = []

    def takes(
        self, messages: list, tokens: list, max_tokens: int, max_conversations: int
    ) -> bool:
        prefix_len = self._shared_turns(messages)
        n_new_tokens = sum(len(turn.ids) for turn in tokens[prefix_len:])
        fits = n_new_tokens == 0 or self.n_tokens + n_new_tokens <= max_tokens
        return prefix_len > 0 and fits and len(self.members) < max_conversations

    def add(
        self, metadata: dict, messages: list[tuple[str, str]], tokens: list[TurnTokens]
    ) -> None:
        prefix_len = self._shared_turns(messages)
        del self._branch[prefix_len:]
        for message, turn_tokens in zip(messages[prefix_len:], tokens[prefix_len:]):
            node = _Node(len(self._nodes), message, turn_tokens, self.n_tokens)
            if self._branch:
                node.parent, node.ancestors = (
                    self._branch[-1].number,
                    self._branch[-1].lineage(),
                )
            self._nodes.append(node)
            self._branch.append(node)
            self.n_tokens = node.end
        for node in self._branch:
            node.n_conversations += 1
        self.members.append(metadata | {"last_node": self._branch[-1].number})

    def as_row(self) -> dict:
        return {
            "token_ids": np.concatenate([node.tokens.ids for node in self._nodes]),
            "position_ids": np.concatenate(
                [node.position_ids() for node in self._nodes]
            ),
            "loss_mask": np.concatenate(
                [node.tokens.loss_mask for node in self._nodes]
            ),
            "nodes": [
                {name: getattr(node, name) for name in _NODE_FIELDS}
                for node in self._nodes
            ],
            "conversations": self.members,
        }

    def _shared_turns(self, messages: list[tuple[str, str]]) -> int:
        """Return the number of leading turns shared with the current branch.

        Turns are compared by value, since their hashes are only used for sorting.
        """
        matches = [
            node.said == message for node, message in zip(self._branch, messages)
        ]
        return [*matches, False].index(False)


def _tokenize_conversations(
    batches: Iterable[pa.RecordBatch], template: ChatTemplate, train_on_eot: bool
) -> Iterator[tuple[dict, list[tuple[str, str]], list[TurnTokens]]]:
    """Group sorted turns by conversation and yield its ids, (role, text) pairs and tokens."""

    def tokenize_batch(batch: pa.RecordBatch) -> Iterator[tuple]:
        messages = list(zip(batch["role"].to_pylist(), batch["text"].to_pylist()))
        unique_messages = list(set(messages))
        tokens = dict(
            zip(unique_messages, template.encode(unique_messages, train_on_eot))
        )
        return zip(
            batch.select(list(_MEMBER_FIELDS)).to_pylist(),
            messages,
            map(tokens.get, messages),
        )

    turns = (turn for batch in batches for turn in tokenize_batch(batch))
    for metadata, conversation_turns in groupby(turns, itemgetter(0)):
        _, messages, tokens = map(list, zip(*conversation_turns))
        yield metadata, messages, tokens


def _decode_parts(sequence: pa.StructScalar, template: ChatTemplate) -> Iterator[dict]:
    ids = sequence["token_ids"].values.to_numpy()
    loss_mask = sequence["loss_mask"].values.to_numpy(zero_copy_only=False)
    nodes = sequence["nodes"].as_py()
    spans = (slice(node["start"], node["end"]) for node in nodes)
    turns = list(
        template.decode([TurnTokens(ids[span], loss_mask[span]) for span in spans])
    )
    for metadata in sequence["conversations"].as_py():
        branch = [metadata.pop("last_node")]
        while nodes[branch[-1]]["parent"] >= 0:
            branch.append(nodes[branch[-1]]["parent"])
        yield metadata | {
            "turns": [turns[node_index] for node_index in reversed(branch)]
        }
