"""Built-in expressions on spans: arrays of `kind`, `start` and exclusive `end`, in code points."""

from codecs import BOM_UTF32_BE
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SUM_BLOCK_SIZE = 256


def match_end_offsets(text: Column, pattern: str) -> Column:
    """Where each leftmost, non-overlapping match of a `pattern` that is never empty ends."""
    matches = F.regexp_extract_all(text, F.lit(pattern), 0)
    strides = F.zip_with(
        F.split(text, pattern),
        matches,
        lambda gap, match: F.length(gap) + F.length(match),
    )
    return _evaluate_once(F.array_compact(strides), _cumulative_sums)


def redact(docs: DataFrame, spans: Column, placeholder: str) -> DataFrame:
    """Replace the `spans` of each `text` by `placeholder`, and keep any `n_chars` true.

    Spans that overlap or touch share one placeholder. A row without spans is unchanged.
    """

    def rewritten(found: Column) -> Column:
        # With starts and ends sorted apart, the text from the nth end to the next start is free.
        starts = F.concat(F.array(F.lit(0)), F.sort_array(found["end"]))
        ends = F.concat(F.sort_array(found["start"]), F.array(F.length("text")))
        gaps = F.filter(
            F.zip_with(starts, ends, lambda start, end: F.array(start, end - start)),
            lambda gap, at: (gap[1] > 0) | (at == 0) | (at == F.size(found)),
        )
        # Cutting UTF-8 by code points would read the text from its start for every gap.
        pieces = _evaluate_once(
            F.encode("text", "UTF-32"),
            lambda wide: F.transform(
                gaps, lambda gap: _decode_utf32_slice(wide, gap[0], gap[1])
            ),
        )
        return F.array_join(pieces, placeholder)

    has_spans = F.size(spans) > 0
    text = F.when(has_spans, _evaluate_once(spans, rewritten)).otherwise(F.col("text"))
    docs = docs.withColumn("text", text)
    if "n_chars" not in docs.columns:
        return docs
    n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
    return docs.withColumn(
        "n_chars", F.when(has_spans, n_chars).otherwise(F.col("n_chars"))
    )


def _decode_utf32_slice(wide: Column, start: Column, length: Column) -> Column:
    # The decoder takes off one leading mark, which must not be one that belongs to the text.
    marked = F.concat(F.lit(BOM_UTF32_BE), F.substring(wide, 4 * start + 1, 4 * length))
    return F.decode(marked, "UTF-32")


def _cumulative_sums(values: Column) -> Column:
    """Summed block by block, since appending to an array copies it."""

    def extended(totals: Column, first: Column) -> Column:
        block = F.aggregate(
            F.slice(values, first, _SUM_BLOCK_SIZE),
            F.slice(totals, -1, 1),
            lambda sums, value: F.array_append(sums, F.element_at(sums, -1) + value),
        )
        return F.concat(totals, F.slice(block, 2, _SUM_BLOCK_SIZE))

    firsts = F.sequence(F.lit(1), F.size(values) + 1, F.lit(_SUM_BLOCK_SIZE))
    zero = F.array(F.lit(0)).cast("array<int>")
    return F.slice(F.aggregate(firsts, zero, extended), 2, F.size(values))


def _evaluate_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)` with `value` computed once, even if it is used inside a loop over an array."""
    return F.transform(F.array(value), use)[0]
