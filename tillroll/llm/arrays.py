"""Vectorised Arrow and NumPy helpers for processing batches of text within a task."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_SLICE_BYTES = 2 << 20
# 2**64 divided by the golden ratio: an odd multiplier that mixes bits well.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def iter_text_slices(texts: pa.Array) -> Iterator[pa.LargeStringArray]:
    """Yield consecutive slices of about 2 MB, never splitting a text. Nulls become empty strings."""
    texts = texts.cast(pa.large_string()).fill_null("")
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy())
    boundaries = [
        0,
        *(np.flatnonzero(np.diff(end_offsets // _SLICE_BYTES)) + 1),
        len(texts),
    ]
    for start, end in zip(boundaries, boundaries[1:]):
        yield texts[start:end]


def map_slices(function: Callable[[pa.Array], pa.Array], texts: pa.Array) -> pa.Array:
    """Apply `function` slice by slice, so that its working memory does not grow with the batch."""
    return pa.concat_arrays(
        [function(text_slice) for text_slice in iter_text_slices(texts)]
    )


def get_bytes_and_offsets(
    values: pa.LargeStringArray | pa.LargeBinaryArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of `values`, and their offsets in it."""
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def row_indices_to_offsets(row_indices: np.ndarray, n_rows: int) -> np.ndarray:
    """Convert ascending per-element row indices to `n_rows + 1` list offsets."""
    return np.searchsorted(row_indices, np.arange(n_rows + 1))


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_list_array(list_array: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Return flat values and offsets, inverting `to_list_array`. Null lists are treated as empty."""
    lengths = pc.list_value_length(list_array).fill_null(0).to_numpy()
    return list_array.flatten(), np.concatenate([[0], np.cumsum(lengths)])


def pack_token_ids(token_ids: pa.ListArray) -> pa.BinaryArray:
    """Serialise each list of ids as little-endian unsigned 32-bit integers."""
    ids, offsets = flatten_list_array(token_ids)
    buffers = (4 * offsets).astype(np.int32), ids.to_numpy().astype("<u4")
    return pa.Array.from_buffers(
        pa.binary(), len(token_ids), [None, *map(pa.py_buffer, buffers)]
    )


class EncodedWords(NamedTuple):
    """Dictionary-encoded words in order: word `i` is `distinct[codes[i]]`, from text `owners[i]`."""

    distinct: pa.Array
    codes: np.ndarray
    owners: np.ndarray


def split_words(texts: pa.Array) -> EncodedWords:
    """Split on ASCII whitespace and dictionary-encode, so each distinct word is processed once."""
    words = pc.ascii_split_whitespace(texts)
    encoded = words.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    non_empty = codes != encoded.dictionary.index("").as_py()
    return EncodedWords(
        encoded.dictionary,
        codes[non_empty],
        pc.list_parent_indices(words).to_numpy()[non_empty],
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


def extend_hashes(prefix_hashes: np.ndarray, next_values: np.ndarray) -> np.ndarray:
    """Combine each prefix hash with the next element into a 64-bit hash of the longer sequence."""
    hashes = prefix_hashes * _HASH_MULTIPLIER
    hashes ^= hashes >> np.uint64(29)
    hashes += next_values
    return hashes
