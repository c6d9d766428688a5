"""A trigram inverted index for finding candidate documents for a regex search.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). The index and its queries
are lowercased, so one index supports both case-sensitive and case-insensitive patterns.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from re import _parser as syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.documents import text_or_empty

_MAX_EXACT_STRINGS = 64
_MAX_CLASS_SIZE = 8
_CHUNK_BYTES = 8192


@dataclass(frozen=True)
class AllOf:
    parts: frozenset["Query"]


@dataclass(frozen=True)
class AnyOf:
    parts: frozenset["Query"]


Query = str | AllOf | AnyOf
MATCH_ALL = AllOf(frozenset())


def build_trigram_query(pattern: str) -> Query:
    """Build a trigram prefilter for `pattern`, or return `MATCH_ALL` if no trigram is required."""
    return _as_query(_analyse_sequence(syntax.parse(pattern)))


def document_slot() -> Column:
    """Return a document's slot (its index key). Collisions only add false-positive candidates."""
    return F.coalesce(F.col("doc_id").cast("long"), F.xxhash64(text_or_empty()))


def build_index(docs_df: DataFrame) -> DataFrame:
    """Build postings as one `documents` bitmap per byte `trigram` and `block` of 64 slots.

    Persist the result to run new patterns without rescanning the texts. Otherwise, Spark pushes the
    trigram filter down and builds only the requested postings.
    """
    slot = F.col("slot")
    data = F.col("data")
    chunk = F.col("chunk")
    chunk_starts = F.sequence(
        F.lit(1), F.greatest(F.length(data), F.lit(1)), F.lit(_CHUNK_BYTES)
    )
    slot_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(slot, 64).cast("int")
    )
    return (
        docs_df.select(
            document_slot().alias("slot"), F.lower("text").cast("binary").alias("data")
        )
        .withColumn("from", F.explode(chunk_starts))
        .select(
            "slot", F.substring(data, F.col("from"), _CHUNK_BYTES + 2).alias("chunk")
        )
        .withColumn("last", F.greatest(F.length(chunk) - 2, F.lit(1)))
        .withColumn("at", F.explode(F.sequence(F.lit(1), "last")))
        .groupBy(
            F.substring(chunk, F.col("at"), 3).cast("string").alias("trigram"),
            F.shiftright(slot, 6).alias("block"),
        )
        .agg(F.bit_or(slot_mask).alias("documents"))
    )


def find_candidates(index_df: DataFrame, queries: Mapping[int, Query]) -> DataFrame:
    """Return each slot (`key`) that matches any query, with the ids of all matching `queries`.

    Each block collects only the postings of the requested trigrams and intersects them 64 documents
    at a time, so a trigram that occurs in every document does not become a hot key.
    """
    query_trigrams = sorted(set().union(*map(_collect_trigrams, queries.values())))
    postings = F.map_from_entries(F.collect_list(F.struct("trigram", "documents")))
    matched_query_ids = (
        F.when(F.bit_get(f"met_{query_id}", "bit") == 1, query_id)
        for query_id in queries
    )
    return (
        index_df.filter(F.col("trigram").isin(query_trigrams))
        .groupBy("block")
        .agg(postings.alias("postings"))
        .select(
            "block",
            *(
                _evaluate(query).alias(f"met_{query_id}")
                for query_id, query in queries.items()
            ),
        )
        .withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(63))))
        .select(
            (F.shiftleft("block", 6) + F.col("bit")).alias("key"),
            F.array_compact(F.array(*matched_query_ids)).alias("queries"),
        )
        .filter(F.size("queries") > 0)
    )


def _evaluate(query: Query) -> Column:
    if isinstance(query, str):
        return F.coalesce(F.try_element_at("postings", F.lit(query)), F.lit(0))
    bitmaps = map(
        _evaluate, sorted(query.parts, key=lambda part: sorted(_collect_trigrams(part)))
    )
    if isinstance(query, AllOf):
        return reduce(lambda left, right: left.bitwiseAND(right), bitmaps)
    return reduce(lambda left, right: left.bitwiseOR(right), bitmaps)


def _collect_trigrams(query: Query) -> set[str]:
    return (
        {query}
        if isinstance(query, str)
        else set().union(*map(_collect_trigrams, query.parts))
    )


# Result of analysing a subpattern: the exact set of strings it matches, or a query as a fallback.
_MatchInfo = set[str] | Query


def _analyse_sequence(nodes: Iterable[tuple]) -> _MatchInfo:
    required, exact_strings = [], {""}
    for match_info in (_analyse_element(*node) for node in nodes):
        if not isinstance(match_info, set):
            required, exact_strings = [*required, exact_strings, match_info], {""}
        elif len(exact_strings) * len(match_info) > _MAX_EXACT_STRINGS:
            required, exact_strings = [*required, exact_strings], match_info
        else:
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in match_info
            }
    return (
        _combine(AllOf, map(_as_query, [*required, exact_strings]))
        if required
        else exact_strings
    )


def _analyse_element(opcode: int, value) -> _MatchInfo:
    match opcode:
        case syntax.LITERAL if value < 128:
            return {chr(value).lower()}
        case syntax.RANGE if value[1] < min(128, value[0] + _MAX_CLASS_SIZE):
            return {chr(code).lower() for code in range(value[0], value[1] + 1)}
        case syntax.IN:
            return _merge_alternatives([_analyse_element(*member) for member in value])
        case syntax.BRANCH:
            return _merge_alternatives(
                [_analyse_sequence(branch) for branch in value[1]]
            )
        case syntax.SUBPATTERN:
            return _analyse_sequence(value[-1])
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return {""}
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            min_repeats, max_repeats, body = value
            if (min_repeats, max_repeats) == (0, 1):
                return _merge_alternatives([_analyse_sequence(body), {""}])
            prefix_info = _analyse_sequence(list(body) * min(min_repeats, 3))
            return (
                prefix_info
                if min_repeats == max_repeats <= 3
                else _as_query(prefix_info)
            )
    return MATCH_ALL


def _merge_alternatives(alternatives: list[_MatchInfo]) -> _MatchInfo:
    if all(isinstance(alternative, set) for alternative in alternatives):
        return set().union(*alternatives)
    return _combine(AnyOf, map(_as_query, alternatives))


def _as_query(known: _MatchInfo) -> Query:
    if not isinstance(known, set):
        return known
    trigram_lists = ([text[i : i + 3] for i in range(len(text) - 2)] for text in known)
    return _combine(AnyOf, (_combine(AllOf, trigrams) for trigrams in trigram_lists))


def _combine(query_type: type[AllOf] | type[AnyOf], queries: Iterable[Query]) -> Query:
    parts = {
        part
        for query in queries
        for part in (query.parts if isinstance(query, query_type) else [query])
    }
    if MATCH_ALL in parts:
        return MATCH_ALL
    return parts.pop() if len(parts) == 1 else query_type(frozenset(parts))
