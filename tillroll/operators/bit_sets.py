"""Bit set prefiltering to detect, at scan time, rows with no match in a table too large to broadcast."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import unique_column_name

# Maximum number of 64-bit words to broadcast, regardless of table size.
_WORDS = 1 << 21
# Above this many members, the false-positive rate is too high for the filter to be worthwhile.
MAX_USEFUL_MEMBERS = 32 * _WORDS


def bit(position: Column) -> Column:
    """Return a 64-bit mask with only the bit at `position` set."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), position.cast("int"))


def split_by_bit_set(
    rows: DataFrame, members_df: DataFrame, key_hash: Column
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible matches in `members_df` and definite non-matches.

    Membership is tested on the 64-bit `key_hash` without shuffling `rows`. Null hashes never match.
    """
    word_index = F.pmod(F.shiftright(key_hash, 6), _WORDS)
    mask = bit(F.pmod(key_hash, 64))
    word_col = unique_column_name(rows, "_word")
    bits_col = unique_column_name(rows, "_bits")
    bit_set_df = F.broadcast(
        members_df.groupBy(word_index.alias(word_col)).agg(
            F.bit_or(mask).alias(bits_col)
        )
    )
    is_set = (word_index == F.col(word_col)) & (mask.bitwiseAND(F.col(bits_col)) != 0)
    return rows.join(bit_set_df, is_set, "left_semi"), rows.join(
        bit_set_df, is_set, "left_anti"
    )
