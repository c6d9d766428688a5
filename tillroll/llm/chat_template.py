"""Chat template for encoding turns as tokens and decoding tokens back into turns."""

import re
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillroll.llm.arrays import flatten_list_array
from tillroll.llm.bpe import decode_ids
from tillroll.llm.tokenizing import library_encoder, load_tokenizer

# Start and end markers for each standard role.
_ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("<s>", "</s>"),
}
# Any other role is named explicitly: [ROLE]tool[TURN]text[/TURN].
_ROLE = "[ROLE]"
_TURN = "[TURN]"
_END_OF_TURN = "[/TURN]"
CONTROL_STRINGS = (*chain(*_ROLE_MARKERS.values()), _ROLE, _TURN, _END_OF_TURN)

_ROLE_BY_MARKER = {
    start_marker: role for role, (start_marker, _) in _ROLE_MARKERS.items()
}
_CONTROL_PATTERN = re.compile("(" + "|".join(map(re.escape, CONTROL_STRINGS)) + ")")
_ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)


def escape(text: str) -> str:
    r"""Escape backslashes and control strings with a backslash: `</s>` becomes `<\/s>`."""
    return _CONTROL_PATTERN.sub(
        lambda match: f"{match[0][0]}\\{match[0][1:]}", text.replace("\\", r"\\")
    )


def unescape(text: str) -> str:
    return _ESCAPE_PATTERN.sub(r"\1", text)


class TurnTokens(NamedTuple):
    ids: np.ndarray
    loss_mask: np.ndarray


class ChatTemplate:
    """Chat template for a byte-level tokenizer. Control strings take the ids after its highest."""

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        self._encode = library_encoder(tokenizer_json, True)
        self._first_control_id = (
            max(load_tokenizer(tokenizer_json).get_vocab().values()) + 1
        )

    def encode(
        self, turns: Sequence[tuple[str, str]], train_on_eos: bool
    ) -> Iterator[TurnTokens]:
        """Tokenize each (role, text) pair. Only assistant turns contribute to the loss."""
        escaped = [escape(part) for turn in turns for part in turn]
        ids, offsets = flatten_list_array(
            self._encode(pa.array(escaped, pa.large_string()))
        )
        parts = np.split(ids.to_numpy(), offsets[1:-1])
        for (role, _), role_ids, text_ids in zip(turns, parts[::2], parts[1::2]):
            start_marker, end_marker = _ROLE_MARKERS.get(role, (_TURN, _END_OF_TURN))
            header = [] if role in _ROLE_MARKERS else [self._control(_ROLE), role_ids]
            tokens = np.concatenate(
                [
                    *header,
                    self._control(start_marker),
                    text_ids,
                    self._control(end_marker),
                ]
            )
            loss_mask = np.zeros(len(tokens), bool)
            loss_mask[1 : None if train_on_eos else -1] = role == "assistant"
            yield TurnTokens(tokens, loss_mask)

    def decode(self, turns: Sequence[TurnTokens]) -> Iterator[dict]:
        """Yield each turn's `role`, `text`, `formatted_chars` and the `loss_text` its mask selects."""
        decoded = self.spell(
            [ids for turn in turns for ids in (turn.ids, turn.ids[turn.loss_mask])]
        )
        for formatted, loss_text in zip(decoded[::2], decoded[1::2]):
            _, start_marker, *segments, _, _ = _CONTROL_PATTERN.split(formatted)
            yield {
                "role": (
                    unescape(segments[0])
                    if start_marker == _ROLE
                    else _ROLE_BY_MARKER[start_marker]
                ),
                "text": unescape(segments[-1]),
                "loss_text": unescape(loss_text),
                "formatted_chars": len(formatted),
            }

    def spell(self, sequences: Sequence[np.ndarray]) -> list[str]:
        """Decode each id sequence to formatted text, preserving control strings and escapes."""
        ids = pa.array(sequences, pa.list_(pa.int32()))
        return decode_ids(ids, self._definition, CONTROL_STRINGS).to_pylist()

    def _control(self, marker: str) -> np.ndarray:
        return np.array(
            [self._first_control_id + CONTROL_STRINGS.index(marker)], np.int32
        )


@lru_cache(maxsize=1)
def chat_template(tokenizer_json: str) -> ChatTemplate:
    """Return the chat template, cached per worker for reuse across tasks."""
    return ChatTemplate(tokenizer_json)
