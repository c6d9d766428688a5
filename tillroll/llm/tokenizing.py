"""Batch tokenization that splits texts into pieces and encodes each distinct piece only once."""

import json
import os
import string
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillroll.llm.arrays import (
    to_list_array,
    map_slices,
    row_indices_to_offsets,
    get_bytes_and_offsets,
)

_MAX_CACHED_PIECES = 500_000
_MAX_CACHED_PIECE_LENGTH = 48
_PIECES_PER_CALL = 10_000
_PUNCTUATION = ",.!?;:#$%&*"
# Pre-tokenizer regex used by vocabularies with end-of-word suffixes.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def read_tokenizer(filename: str, directory: str | None = None) -> str:
    """Read a tokenizer's JSON definition from `directory`, which defaults to `$TOKENIZER_DIR`.

    Operators send this string to the executors, so executors do not need a copy of the file.
    """
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError("name the folder of the tokenizer files, or set TOKENIZER_DIR")
    return Path(directory, filename).read_text(encoding="utf-8")


def load_tokenizer(tokenizer_json: str) -> Tokenizer:
    """Load a tokenizer with truncation and padding disabled."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class PieceEncoder:
    """Encodes texts as lists of token ids, calling `encode_pieces` only for cache misses.

    Texts are split at boundaries that no token can span. `encode_pieces` returns each piece's ids
    as packed 32-bit integers. Texts are encoded whole unless the tokenizer is known to support
    splitting.
    """

    def __init__(self, config: dict, encode_pieces: Callable[[list[str]], list[bytes]]):
        self._may_cut = supports_splitting(config)
        self._encode_pieces = encode_pieces
        self._pieces = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.large_binary())

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        return map_slices(self._encode_slice, texts)

    def _encode_slice(self, texts: pa.LargeStringArray) -> pa.ListArray:
        data, text_offsets = get_bytes_and_offsets(texts)
        split_mask = (
            _safe_split_mask(data) if self._may_cut else np.zeros(len(data) + 1, bool)
        )
        split_mask[text_offsets] = True
        split_offsets = np.flatnonzero(split_mask)
        pieces = pa.LargeStringArray.from_buffers(
            len(split_offsets) - 1, pa.py_buffer(split_offsets), pa.py_buffer(data)
        ).dictionary_encode()
        ids, piece_offsets = get_bytes_and_offsets(
            self._look_up(pieces.dictionary).take(pieces.indices)
        )
        return to_list_array(
            ids.view(np.int32),
            piece_offsets[np.searchsorted(split_offsets, text_offsets)] // 4,
        )

    def _look_up(self, pieces: pa.LargeStringArray) -> pa.LargeBinaryArray:
        """Return token ids for the distinct `pieces` and move them to the front of the LRU cache.

        The cache uses two parallel arrays because an equivalent dict takes far more memory.
        """
        piece_indices = pc.index_in(self._pieces, pieces).fill_null(-1).to_numpy()
        is_hit = piece_indices >= 0
        is_uncached = np.ones(len(pieces), bool)
        is_uncached[piece_indices[is_hit]] = False
        new_ids = self._encode_pieces(
            pieces.filter(is_uncached).to_numpy(zero_copy_only=False).tolist()
        )
        ids = pa.concat_arrays(
            [self._ids.filter(is_hit), pa.array(new_ids, pa.large_binary())]
        )
        ids = ids.take(
            np.argsort(
                np.concatenate([piece_indices[is_hit], np.flatnonzero(is_uncached)])
            )
        )

        is_cacheable = pc.less_equal(pc.binary_length(pieces), _MAX_CACHED_PIECE_LENGTH)
        self._pieces, self._ids = (
            pa.concat_arrays([current.filter(is_cacheable), cached.filter(~is_hit)])[
                :_MAX_CACHED_PIECES
            ]
            for current, cached in ((pieces, self._pieces), (ids, self._ids))
        )
        return ids


@lru_cache(maxsize=1)
def library_encoder(
    tokenizer_json: str, special_tokens_as_text: bool = False
) -> PieceEncoder:
    """Return an encoder backed by the `tokenizers` library, cached per worker across tasks."""
    tokenizer = load_tokenizer(tokenizer_json)
    tokenizer.encode_special_tokens = special_tokens_as_text

    def encode_pieces(pieces: list[str]) -> list[bytes]:
        encoded = []
        for batch_start in range(0, len(pieces), _PIECES_PER_CALL):
            batch = pieces[batch_start : batch_start + _PIECES_PER_CALL]
            encoding = tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids = np.array(encoding.ids, np.int32).tobytes()
            byte_offsets = (
                row_indices_to_offsets(np.array(encoding.word_ids), len(batch)) * 4
            ).tolist()
            encoded += [
                ids[start:end] for start, end in zip(byte_offsets, byte_offsets[1:])
            ]
        return encoded

    return PieceEncoder(json.loads(tokenizer_json), encode_pieces)


def _safe_split_mask(data: np.ndarray) -> np.ndarray:
    """Flag the byte offsets at which UTF-8 text can be split safely.

    These are where whitespace follows a visible character or punctuation follows a letter.
    """
    prev_bytes, next_bytes = data[:-1], data[1:]
    is_visible = (prev_bytes > 0x20) & (prev_bytes < 0x7F)
    # Two-byte characters at or above U+00C0 are never whitespace.
    is_visible[1:] |= (data[:-2] >= 0xC3) & (data[:-2] < 0xE0)
    split_mask = np.zeros(len(data) + 1, bool)
    split_mask[1:-1] = is_visible & (
        (next_bytes == ord(" ")) | (next_bytes == ord("\n"))
    )
    punct_indices = np.flatnonzero((next_bytes > 0x20) & (next_bytes < 0x40))
    punct_indices = punct_indices[
        np.isin(next_bytes[punct_indices], list(_PUNCTUATION.encode()))
    ]
    split_mask[
        punct_indices[
            np.isin(prev_bytes[punct_indices], list(string.ascii_letters.encode()))
        ]
        + 1
    ] = True
    return split_mask


def supports_splitting(config: dict) -> bool:
    """Return whether the tokenizer encodes both sides of every safe split point independently."""
    for step in _get_pipeline_steps(config["normalizer"], "normalizers"):
        collapses_whitespace = (
            step.get("pattern") == {"Regex": r"\s+"} and step["content"] == " "
        )
        if step["type"] not in ("NFC", "Lowercase") and not collapses_whitespace:
            return False
    for token in config["added_tokens"]:
        delimiters_in_token = set(token["content"]) & set(_PUNCTUATION + " \n")
        if delimiters_in_token or token["rstrip"] or token["single_word"]:
            return False
    match _get_pipeline_steps(config["pre_tokenizer"], "pretokenizers"):
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return True
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False},
        ]:
            return pattern == _WORD_PATTERN
    return False


def _get_pipeline_steps(component: dict | None, sequence_field: str) -> list[dict]:
    return component.get(sequence_field, [component]) if component else []
