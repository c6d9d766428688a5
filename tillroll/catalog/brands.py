"""Fuzzy matching of brand name variants to a canonical title.

Titles that differ only in case, spacing, punctuation, accents or Unicode form share a normalised
*spelling*. A rare spelling at edit distance 1 from a much more frequent one is treated as its typo.
Brands with comparable frequencies are not merged, however similar their spellings are.

To avoid pairwise comparison, each spelling gets blocking keys that it shares only with spellings
one edit away, and is joined to the most frequent spelling per key. The cost is linear in the total
number of characters, even if all spellings are similar.
"""

from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.joins import lookup_join
from tillroll.sources.csv_input import MISSING_TOKENS
from tillroll.sources.scratch import materialize

# Punctuation, whitespace, invisible characters and accents do not distinguish brands.
_IGNORED_CHARS_PATTERN = r"[\p{P}\p{Z}\p{Cc}\p{Cf}\p{InCombiningDiacriticalMarks}]"


@dataclass(frozen=True)
class TypoRatios:
    """Minimum brand-to-typo frequency ratios for merging spellings at edit distance 1.

    Names shorter than `short_length` are one edit away from many others, so the higher ratio
    applies if either name is that short. Thresholds are relative, not absolute listing counts.
    """

    usual: float = 16.0
    short: float = 64.0
    short_length: int = 5

    def __post_init__(self):
        if min(self.usual, self.short) <= 1:
            raise ValueError("a brand must be more common than its typo")


def match_brand_spellings(
    listings: DataFrame, ratios: TypoRatios = TypoRatios()
) -> DataFrame:
    """Return each distinct non-null `title` with its canonical `brand` and `listings` count.

    The brand is the most frequent title with the canonical spelling. `match` is the match type:
    'exact', 'variant' (same normalised spelling) or 'typo'. For blank titles and placeholders such
    as 'NA', `match` is 'none' and `brand` is null.
    """
    title_counts = listings.where(F.col("title").isNotNull()).groupBy("title").count()
    titles = materialize(
        title_counts.select(
            "title",
            F.col("count").alias("listings"),
            _normalize_title().alias("spelling"),
        )
    )
    # Break frequency ties by shortest title to prefer the unpadded form.
    sort_key = F.struct(-F.col("listings"), F.length("title"), "title")
    spellings = materialize(
        titles.where(F.col("spelling").isNotNull())
        .groupBy("spelling")
        .agg(
            F.sum("listings").alias("uses"), F.min_by("title", sort_key).alias("brand")
        )
        .withColumn("id", F.unhex(F.md5("spelling")))
    )
    corrections = _find_typo_corrections(spellings, ratios)
    corrected = lookup_join(spellings.select("spelling", "id"), corrections, ["id"])
    canonical_ids = corrected.select(
        "spelling",
        F.coalesce("meant", "id").alias("id"),
        F.col("meant").isNotNull().alias("is_typo"),
    )
    brands = materialize(
        canonical_ids.join(spellings.select("id", "brand"), "id").drop("id")
    )
    match_type = (
        F.when(F.col("brand").isNull(), "none")
        .when(F.col("is_typo"), "typo")
        .when(F.col("title") == F.col("brand"), "exact")
        .otherwise("variant")
    )
    matched = lookup_join(titles, brands, ["spelling"])
    return matched.select("title", "brand", match_type.alias("match"), "listings")


def _normalize_title() -> Column:
    """Reduce `title` to case-folded letters, digits and symbols; null if empty or a placeholder."""

    # Spark has no Unicode normalisation. The UDF is nested so it is pickled by value for executors.
    @F.pandas_udf("string")
    def normalize_unicode(titles: pd.Series) -> pd.Series:
        return titles.str.normalize("NFKD").str.casefold()

    normalized = F.regexp_replace(
        normalize_unicode("title"), _IGNORED_CHARS_PATTERN, ""
    )
    return F.when(
        ~F.trim("title").isin(*MISSING_TOKENS), F.nullif(normalized, F.lit(""))
    )


def _find_typo_corrections(spellings: DataFrame, ratios: TypoRatios) -> DataFrame:
    """Map the `id` of each misspelling to the id of its canonical spelling (`meant`)."""
    min_ratio = F.when(F.col("size") < ratios.short_length, ratios.short).otherwise(
        ratios.usual
    )
    edit_keys = _generate_edit_keys(spellings).withColumn("ratio", min_ratio)
    most_frequent = edit_keys.groupBy("key", F.col("ratio").alias("brand_ratio")).agg(
        F.max(F.struct("uses", "id")).alias("commonest")
    )
    corrections = (
        edit_keys.join(most_frequent, "key")
        .where(
            F.col("uses") * F.greatest("ratio", "brand_ratio")
            <= F.col("commonest.uses")
        )
        .groupBy("id")
        .agg(F.max("commonest")["id"].alias("meant"))
    )
    return _resolve_correction_chains(materialize(corrections))


def _generate_edit_keys(spellings: DataFrame) -> DataFrame:
    """Generate three blocking keys per character of each spelling, one `key` per row.

    Each key hashes the prefix and suffix around an edit position: the character, the gap before it,
    or the character and the next one. Two spellings therefore share a key if they differ by one
    substitution, deletion, insertion or adjacent transposition. Every key includes the digits, so
    that "Studio 54" is not treated as a typo of "Studio 55".
    """
    char_arrays = spellings.repartition("id").select(
        "id",
        "uses",
        F.xxhash64(F.regexp_replace("spelling", r"\P{N}", "")).alias("digits"),
        F.length("spelling").alias("size"),
        # Append a "." sentinel so the position after the last character also gets a row.
        F.split(F.concat("spelling", F.lit(".")), "").alias("letters"),
    )
    chars = char_arrays.select("*", F.posexplode("letters").alias("at", "letter")).drop(
        "letters"
    )

    # A string's hash is the XOR of its character hashes, so running windows give the hash of every
    # prefix and suffix.
    spelling_window = Window.partitionBy("id")
    running_window = spelling_window.orderBy("at")
    forward_hash = F.xxhash64("letter", "at")
    reverse_hash = F.xxhash64("letter", F.col("size") - F.col("at"))
    hashed = chars.withColumns(
        {
            "before": F.bit_xor(forward_hash)
            .over(running_window)
            .bitwiseXOR(forward_hash),
            "after": F.bit_xor(reverse_hash)
            .over(spelling_window)
            .bitwiseXOR(F.bit_xor(reverse_hash).over(running_window)),
        }
    )
    sorted_pair = F.sort_array(F.array("letter", F.lead("letter").over(running_window)))
    keys = F.array(
        F.xxhash64("digits", "before", "after"),
        F.xxhash64("digits", "before", F.col("after").bitwiseXOR(reverse_hash)),
        F.xxhash64(
            "digits", "before", sorted_pair, F.lead("after").over(running_window)
        ),
    )
    keyed = hashed.withColumn("keys", keys)
    return keyed.select("id", "uses", "size", F.explode("keys").alias("key"))


def _resolve_correction_chains(corrections: DataFrame) -> DataFrame:
    """Resolve transitive corrections so that each typo maps directly to its canonical spelling.

    This converges in a few iterations because frequency grows geometrically along a chain.
    """
    while True:
        next_hops = corrections.select(
            F.col("id").alias("meant"), F.col("meant").alias("further")
        )
        joined = lookup_join(corrections, next_hops, ["meant"])
        if joined.where(F.col("further").isNotNull()).isEmpty():
            return corrections
        target_id = F.coalesce("further", "meant").alias("meant")
        corrections = materialize(joined.select("id", target_id))
