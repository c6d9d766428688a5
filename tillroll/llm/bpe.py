"""Byte-pair encoding (BPE) by depth-first traversal of a trie of distinct words, and decoding.

Dropping the last token of an encoding gives the encoding of the remaining prefix, and a token
sequence is a valid encoding if and only if every adjacent pair is (Berglund and van der Merwe,
"Formalizing BPE Tokenization", 2023). Storing one token per prefix is therefore enough to
reconstruct every encoding, and words with a common prefix share that computation.
"""

import json
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from os.path import commonprefix

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import unique_column_name
from tillroll.llm.arrays import flatten_list_array, to_list_array, pack_token_ids
from tillroll.llm.tokenizing import PieceEncoder, supports_splitting, load_tokenizer
from tillroll.llm.workers import prepare_workers

# A trie node maps the first symbol of each edge to the edge's label and child node, and
# `_WORD_END` to the word that ends there, if any.
_Trie = dict[str, "tuple[str, _Trie] | str"]
_WORD_END = ""
_WORDS_PER_BRANCH = 256
_NO_MERGE_RANK = 2**30 - 1
_PLAIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))


def encode_texts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Add `token_ids` by encoding each row's full `text` with a byte-level BPE `tokenizer`.

    `tokenizer` is a definition from `read_tokenizer`. No special tokens are added, but any that
    appear literally in a text map to their ids. Null or empty text produces no ids. All rows,
    including duplicates, and all other columns are preserved; an existing `token_ids` column is
    replaced. Does not shuffle.
    """
    _validate_tokenizer_config(json.loads(tokenizer))
    prepare_workers(docs.sparkSession)

    @F.arrow_udf("array<int>")
    def encode_udf(texts: pa.Array) -> pa.Array:
        return trie_encoder(tokenizer)(texts)

    # Mark the UDF nondeterministic so the planner does not repeat it for each use of its result.
    return docs.withColumn("token_ids", encode_udf.asNondeterministic()("text"))


def decode_tokens(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Add or replace `decoded`, the text of each row's `token_ids`, including special tokens.

    A tokenizer with a byte-level decoder returns the original text; one without a decoder returns
    space-separated tokens. Null and unknown ids are skipped, and a null list is treated as empty.
    """
    _validate_tokenizer_config(json.loads(tokenizer))
    prepare_workers(encoded.sparkSession)

    @F.arrow_udf("string")
    def decode_udf(token_ids: pa.Array) -> pa.Array:
        return decode_ids(token_ids, tokenizer)

    return encoded.withColumn("decoded", decode_udf("token_ids"))


def round_trip(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Combine `encode_texts` and `decode_tokens` in one Python worker per task instead of two.

    Also adds or replaces `token_bytes`, the ids as little-endian unsigned 32-bit integers.
    """
    _validate_tokenizer_config(json.loads(tokenizer))
    prepare_workers(docs.sparkSession)

    @F.arrow_udf("token_ids array<int>, token_bytes binary, decoded string")
    def round_trip_udf(texts: pa.Array) -> pa.Array:
        ids = trie_encoder(tokenizer)(texts)
        return pa.StructArray.from_arrays(
            [ids, pack_token_ids(ids), decode_ids(ids, tokenizer)], output_columns
        )

    output_columns = ("token_ids", "token_bytes", "decoded")
    struct_column = unique_column_name(docs, "_round_trip")
    docs = docs.withColumn(struct_column, round_trip_udf.asNondeterministic()("text"))
    return docs.withColumns(
        {name: F.col(struct_column)[name] for name in output_columns}
    ).drop(struct_column)


def decode_ids(
    token_ids: pa.ListArray, tokenizer: str, extra_tokens: tuple[str, ...] = ()
) -> pa.Array:
    """Decode each list of ids to text. `extra_tokens` take the ids after the tokenizer's highest."""
    decode_table, separator = _build_decode_table(tokenizer, extra_tokens)
    ids, offsets = flatten_list_array(token_ids)
    ids = ids.fill_null(-1).to_numpy().clip(-1, len(decode_table) - 2) + 1
    joined = pc.binary_join(
        to_list_array(decode_table.take(ids), offsets), b""
    ).to_pylist()
    return pa.array(
        [raw[len(separator) :].decode(errors="replace") for raw in joined], pa.string()
    )


@dataclass(eq=False, slots=True)
class _Token:
    """A BPE token, with the merge that produces it (if any) and the ranks of merges extending it."""

    id: int
    length: int = 1
    rank: int = -1
    left: "_Token | None" = None
    right: "_Token | None" = None
    ranks_with: dict["_Token", int] = field(default_factory=dict, repr=False)


class _Tail(dict):
    """An automaton state: the longest suffix of the input so far that is a prefix of some token.

    `state[symbol]` is the next state. `inner` and `final` list the word-internal and word-final
    tokens that end at this position, longest first.
    """

    __slots__ = ("_text", "_find", "inner", "final")

    def __init__(
        self, text: str, find_state: Callable[[str], "_Tail"], inner: list, final: list
    ):
        self._text = text
        self._find = find_state
        self.inner = inner
        self.final = final

    def __missing__(self, symbol: str) -> "_Tail":
        return self.setdefault(symbol, self._find(self._text + symbol))


class MergeTable:
    """A vocabulary's merges, indexed to compute the last token of a prefix from shorter prefixes."""

    def __init__(self, model: dict):
        vocabulary = model["vocab"]
        word_suffix = model["end_of_word_suffix"] or ""
        symbols = [
            symbol + suffix
            for symbol in _byte_level_alphabet()
            for suffix in ("", word_suffix)
        ]
        tokens = {symbol: _Token(vocabulary[symbol]) for symbol in symbols}
        # Word-internal and word-final tokens, keyed by their symbols.
        self._inner = {symbol: tokens[symbol] for symbol in _byte_level_alphabet()}
        self._final = {
            symbol: tokens[symbol + word_suffix] for symbol in _byte_level_alphabet()
        }

        for rank, merge in enumerate(model["merges"]):
            left_text, right_text = (
                merge.split(" ") if isinstance(merge, str) else merge
            )
            if (
                left_text + right_text in tokens
                or left_text not in tokens
                or right_text not in tokens
            ):
                raise ValueError(
                    "each token must come from one merge of earlier tokens"
                )
            left = tokens[left_text]
            right = tokens[right_text]
            length = left.length + right.length
            merged = _Token(
                vocabulary[left_text + right_text], length, rank, left, right
            )
            tokens[left_text + right_text] = merged
            if self._inner.get(left_text) is left and _is_compatible_pair(left, right):
                for lookup, suffix in (self._inner, right_text), (
                    self._final,
                    right_text.removesuffix(word_suffix),
                ):
                    if lookup.get(suffix) is right:
                        lookup[left_text + suffix] = merged
            left.ranks_with[right] = rank

        token_texts = (*self._inner, *self._final)
        self._tails = dict.fromkeys(
            text[: n + 1] for text in token_texts for n in range(len(text))
        )
        self._start = _Tail("", self._tail_of, [], [])

    def encode_words(self, words: Iterable[str]) -> Iterator[tuple[str, list[int]]]:
        """Yield each distinct, non-empty word with its ids, building one trie branch at a time."""
        sorted_words = sorted(filter(None, words))
        for start in range(0, len(sorted_words), _WORDS_PER_BRANCH):
            yield from self._walk(
                _build_trie(sorted_words[start : start + _WORDS_PER_BRANCH])
            )

    def _walk(self, trie: _Trie) -> Iterator[tuple[str, list[int]]]:
        # `last[n]` is the last token of the first `n` symbols on the current path.
        last: list[_Token | None] = [None]
        stack = [(0, self._start, edge) for edge in trie.values()]
        while stack:
            depth, state, (label, node) = stack.pop()
            del last[depth + 1 :]
            for symbol in label[:-1]:
                state = state[symbol]
                last.append(_last_token(state.inner, last))
            state, depth = state[label[-1]], len(last)
            if _WORD_END in node:
                ids = []
                token = _last_token(state.final, last)
                end = depth
                while token:
                    ids.append(token.id)
                    end -= token.length
                    token = last[end]
                yield node.pop(_WORD_END), ids[::-1]
            if node:
                last.append(_last_token(state.inner, last))
                stack += [(depth, state, edge) for edge in node.values()]

    def _tail_of(self, text: str) -> _Tail:
        while text not in self._tails:
            text = text[1:]
        if self._tails[text] is None:
            suffixes = [text[start:] for start in range(len(text))]
            inner = [
                self._inner[suffix] for suffix in suffixes if suffix in self._inner
            ]
            final = [
                self._final[suffix] for suffix in suffixes if suffix in self._final
            ]
            self._tails[text] = _Tail(text, self._tail_of, inner, final)
        return self._tails[text]


def _last_token(candidates: list[_Token], last: list[_Token | None]) -> _Token:
    """Return the next prefix's last token: the candidate compatible with the token before it."""
    for token in candidates:
        previous = last[-token.length]
        if (
            previous is None
            or token.length == 1
            or _is_compatible_pair(previous, token)
        ):
            return token


def _is_compatible_pair(left: _Token, right: _Token) -> bool:
    """Return True if no merge crosses the boundary between two adjacent tokens.

    Undoes their merges in reverse rank order and checks whether the two subtokens at the boundary
    would have merged before `rank_limit`, when the undone merge consumed one of them.
    """
    rank_limit = _NO_MERGE_RANK
    while left.ranks_with.get(right, _NO_MERGE_RANK) >= rank_limit:
        if left.rank > right.rank:
            left, rank_limit = left.right, left.rank
        elif right.rank >= 0:
            # When the same merge applies at two positions, the leftmost is applied first.
            right, rank_limit = right.left, right.rank + 1
        else:
            return True
    return False


def _build_trie(words: Iterable[str]) -> _Trie:
    """Build a radix trie, with nodes only where words diverge or end, so a long word is one edge."""
    root: _Trie = {}
    for word in words:
        node, pos = root, 0
        while pos < len(word):
            label, child = node.get(word[pos]) or node.setdefault(
                word[pos], (word[pos:], {})
            )
            if not word.startswith(label, pos):
                prefix_len = len(commonprefix([label, word[pos:]]))
                label, child = label[:prefix_len], {
                    label[prefix_len]: (label[prefix_len:], child)
                }
                node[word[pos]] = (label, child)
            node, pos = child, pos + len(label)
        node[_WORD_END] = word
    return root


class _WordSplitter:
    """Pre-tokenizer that splits text into normalised byte-level words and added-token ids."""

    def __init__(self, tokenizer_json: str, config: dict):
        tokenizer = load_tokenizer(tokenizer_json)
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self.added = {token["content"]: token["id"] for token in config["added_tokens"]}
        alternatives = "|".join(
            map(re.escape, sorted(self.added, key=len, reverse=True))
        )
        self._around_added = re.compile(f"({alternatives or '(?!)'})")

        # Fast path: most pieces are a space plus Latin letters, one word translatable per character.
        self._plain, self._spelt = re.compile("(?!)"), {}
        if supports_splitting(config) and not any(map(str.isalpha, self.added)):
            translation_table = {
                ord(letter): "".join(self(letter)) for letter in _PLAIN_LETTERS
            }
            translation_table[ord(" ")] = "".join(self(" a")).removesuffix("a")
            self._plain = re.compile(f" ?[{_PLAIN_LETTERS}]+")
            self._spelt = translation_table

    def __call__(self, text: str) -> tuple[str | int, ...]:
        if self._plain.fullmatch(text):
            return (text.translate(self._spelt),)
        parts = []
        for part in filter(None, self._around_added.split(text)):
            if part in self.added:
                parts.append(self.added[part])
            else:
                normalized = (
                    self._normalizer.normalize_str(part) if self._normalizer else part
                )
                parts += [
                    word for word, _ in self._splitter.pre_tokenize_str(normalized)
                ]
        return tuple(parts)


@lru_cache(maxsize=1)
def trie_encoder(tokenizer_json: str) -> PieceEncoder:
    """Return the encoder, cached per worker. `tokenizers` only produces the words, not their ids."""
    config = json.loads(tokenizer_json)
    merges = MergeTable(config["model"])
    split_words = _WordSplitter(tokenizer_json, config)

    def encode_pieces(pieces: list[str]) -> list[bytes]:
        pre_tokenized = list(map(split_words, pieces))
        packed = {
            token: array("i", [token]).tobytes() for token in split_words.added.values()
        }
        words = set().union(*pre_tokenized) - packed.keys()
        packed |= {
            word: array("i", ids).tobytes() for word, ids in merges.encode_words(words)
        }
        return [b"".join(map(packed.get, parts)) for parts in pre_tokenized]

    return PieceEncoder(config, encode_pieces)


@lru_cache(maxsize=1)
def _build_decode_table(
    tokenizer_json: str, extra_tokens: tuple[str, ...]
) -> tuple[pa.Array, bytes]:
    """Return the bytes for each id from -1 to max id + 1, and the separator prefixed to tokens."""
    config = json.loads(tokenizer_json)
    tokens = {token_id: token for token, token_id in config["model"]["vocab"].items()}
    tokens |= {token["id"]: token["content"] for token in config["added_tokens"]}
    tokens |= enumerate(extra_tokens, max(tokens) + 1)
    separator, alphabet = (
        (b"", _byte_level_alphabet()) if config["decoder"] else (b" ", {})
    )
    decode_table = [b""] * (max(tokens) + 3)
    for token_id, token in tokens.items():
        raw = (
            bytes(map(alphabet.get, token))
            if set(token) <= alphabet.keys()
            else token.encode()
        )
        decode_table[token_id + 1] = separator + raw
    return pa.array(decode_table, pa.binary()), separator


def _byte_level_alphabet() -> dict[str, int]:
    """Map symbols to bytes. Visible bytes represent themselves; the rest start at U+0100."""
    visible = [
        value for value in range(256) if chr(value).isprintable() and value != ord(" ")
    ]
    invisible = [value for value in range(256) if value not in visible]
    remapped = {chr(256 + index): value for index, value in enumerate(invisible)}
    return {chr(value): value for value in visible} | remapped


def _validate_tokenizer_config(config: dict) -> None:
    model = config["model"]
    decoder = config["decoder"] or {"type": "ByteLevel"}
    model_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    token_options = ("normalized", "single_word", "lstrip", "rstrip")
    if (
        model["type"] != "BPE"
        or decoder["type"] != "ByteLevel"
        or '"ByteLevel"' not in json.dumps(config["pre_tokenizer"])
        or any(model.get(option) for option in model_options)
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError("expected a plain byte-level BPE tokenizer")
