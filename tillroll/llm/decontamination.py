"""Finding benchmark passages in training documents by spaced seeds, in built-in functions only.

A spaced seed (Ma, Tromp and Li, "PatternHunter", 2002) hashes the tokens at the ones of a mask
and ignores those at its zeros, so it survives substitutions that would break every plain n-gram.
Seeds of documents are joined to the benchmark's, and the tokens around each hit are compared.
"""

import itertools
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.documents import join_decisions, row_key, text_or_empty
from tillroll.operators.bit_sets import bit, split_by_bit_set
from tillroll.sources.scratch import materialize

# Seeds have a fixed size of about 250 bytes with their surroundings.
MAX_BROADCAST_SEEDS = 200_000
_NUM_SALTS = 16


def _mask_positions(mask: str) -> list[int]:
    return [at for at, symbol in enumerate(mask) if symbol == "1"]


@dataclass(frozen=True)
class SpacedSeeds:
    """An overlap is `window` aligned tokens of which at most `substitutions` differ.

    The `masks` are checked to be lossless: wherever the substitutions fall, some mask fits into the
    window with its ones on unchanged tokens.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1111011", "111010011")

    def __post_init__(self):
        if not max(map(len, self.masks)) <= self.window <= 31:
            raise ValueError("the window must hold every mask and at most 31 tokens")
        placements = [
            {shift + at for at in _mask_positions(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for changed in itertools.combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(changed) for placement in placements):
                raise ValueError(f"the masks miss substitutions at {changed}")

    @property
    def lead(self) -> int:
        """How many tokens before a seed a window that holds it may start."""
        return self.window - min(map(len, self.masks))


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """The overlaps of whole texts of `docs` with those of `benchmark` (`item_id`, `text`).

    There is a row per document, item and alignment: `key` (see `row_key`), `doc_id`, `item_id`, the
    `start` and exclusive `end` among the document's tokens, and the `item_start`. Tokens are runs
    of letters and digits in lower case, so spacing, case and punctuation do not matter.

    An item too short to fill a window but for its substitutions must occur in full, and one shorter
    than every mask is no evidence and matches nothing. Nor do null and empty texts. Null ids are
    ids like any other, repeated rows count once, and other columns are ignored.
    """
    tests = materialize(
        _explode_seeds(benchmark.select("item_id", "text"), seeds)
        .filter(F.col("seed").isNotNull())
        .select(
            "item_id",
            "seed",
            F.col("position").alias("item_position"),
            (F.size("tokens") - seeds.lead).alias("item_length"),
            _context_tokens(seeds).alias("expected"),
        )
    )
    # A bit set of the benchmark's seeds stops nearly all of the corpus's seeds within the scan.
    corpus = _explode_seeds(
        docs.select(row_key().alias("key"), "doc_id", "text"), seeds
    )
    likely, _ = split_by_bit_set(corpus, tests, F.col("seed"))
    likely = likely.select(
        "key", "doc_id", "seed", "position", _context_tokens(seeds).alias("found")
    )
    matched = F.col("matched")
    first = F.col("position") - seeds.lead
    return (
        _join_seeds(likely, tests)
        .withColumn("matched", _matched_token_mask(seeds))
        .filter(matched != 0)
        .groupBy(
            "key",
            "doc_id",
            "item_id",
            F.expr("position - item_position").alias("shift"),
        )
        .agg(
            F.min(first + F.bit_count(matched.bitwiseAND(-matched) - 1)).alias("start"),
            F.max(first + F.length(F.bin(matched))).alias("end"),
        )
        .withColumn("item_start", F.col("start") - F.col("shift"))
        .drop("shift")
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Per row of `docs`: `doc_id`, `contaminated`, and the `n_items` and `longest_overlap` found.

    The counts are those of `find_overlaps`, and 0 without any. An empty benchmark flags nothing.
    """
    found = (
        find_overlaps(docs, benchmark, seeds)
        .groupBy("key")
        .agg(
            F.count_distinct(F.struct("item_id")).alias("n_items"),
            F.max(F.col("end") - F.col("start")).cast("long").alias("longest_overlap"),
        )
    )
    joined = join_decisions(
        docs.select("doc_id", "text"), row_key(), materialize(found), "left"
    )
    counts = ["n_items", "longest_overlap"]
    contaminated = F.col("n_items").isNotNull().alias("contaminated")
    return joined.select("doc_id", contaminated, *counts).fillna(0, counts)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """The rows of `docs`, with all their columns, in which `find_overlaps` finds nothing."""
    found = materialize(find_overlaps(docs, benchmark, seeds).select("key").distinct())
    return join_decisions(docs, row_key(), found, "left_anti")


def _explode_seeds(texts: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """A row per token `position` and mask with its `seed`, which is null past the text's end.

    The hashed `tokens` are led by `seeds.lead` nulls, so that surroundings align at the start too.
    """
    words = F.regexp_extract_all(
        F.lower(text_or_empty()), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )
    lead = F.array_repeat(F.lit(None).cast("long"), seeds.lead)
    tokens = F.concat(lead, F.transform(words, lambda word: F.xxhash64(word)))
    at = F.col("position") + seeds.lead
    hashes = (
        F.when(
            at + len(mask) <= F.size("tokens"),
            F.xxhash64(
                F.lit(number),
                *(F.get("tokens", at + step) for step in _mask_positions(mask)),
            ),
        )
        for number, mask in enumerate(seeds.masks)
    )
    last = F.greatest(F.size("tokens") - seeds.window, F.lit(0))
    return (
        texts.withColumn("tokens", tokens)
        .withColumn("position", F.explode(F.sequence(F.lit(0), last)))
        .withColumn("seed", F.explode(F.array(*hashes)))
    )


def _context_tokens(seeds: SpacedSeeds) -> Column:
    """The tokens of all windows that hold the seed at `position`."""
    return F.slice("tokens", F.col("position") + 1, seeds.lead + seeds.window)


def _join_seeds(likely: DataFrame, tests: DataFrame) -> DataFrame:
    if tests.count() <= MAX_BROADCAST_SEEDS:
        return likely.join(F.broadcast(tests), "seed")
    # Salted, because one leaked passage may be in a large part of all documents.
    copies = tests.withColumn("salt", F.explode(F.lit(list(range(_NUM_SALTS))))).hint(
        "merge"
    )
    salt = F.pmod(F.xxhash64("key", "position"), _NUM_SALTS)
    return likely.withColumn("salt", salt).join(copies, ["seed", "salt"])


def _matched_token_mask(seeds: SpacedSeeds) -> Column:
    """A bit for each surrounding token that is equal and lies in a window that overlaps."""
    needed = F.least(F.lit(seeds.window - seeds.substitutions), "item_length")
    windows = [(2**seeds.window - 1) << shift for shift in range(seeds.lead + 1)]
    nothing = F.lit(0).cast("long")

    def in_overlaps(equal: Column) -> Column:
        per_window = F.array(*(equal.bitwiseAND(window) for window in windows))
        overlapping = F.filter(per_window, lambda bits: F.bit_count(bits) >= needed)
        return F.aggregate(
            overlapping, nothing, lambda total, bits: total.bitwiseOR(bits)
        )

    equal_bits = F.transform(
        "found",
        lambda token, at: F.when(token == F.get("expected", at), bit(at)).otherwise(0),
    )
    return F.aggregate(equal_bits, nothing, lambda total, one: total + one, in_overlaps)
