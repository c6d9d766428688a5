"""Group near-duplicate documents using MinHash and an LSH forest.

1. Compute every document's signature in one scan, and deduplicate identical shingle sets.
2. Generate a few candidates per set from the forest and verify them against the full shingle sets.
   The connected components of the verified links form the groups.
3. For any root that still contains multiple groups, compare all of its sets exactly, so that
   limiting the candidates in step 2 does not lose any links.

Steps 2 and 3 use a staged copy of only the texts whose sets share a root with another set.
"""

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tillroll.functions.columns import unique_column_name
from tillroll.llm.documents import join_decisions, row_key
from tillroll.llm.link_checks import (
    BLOCK_SHINGLES,
    SimilarityConfig,
    verify_candidate_pairs,
    find_remaining_links,
)
from tillroll.llm.lsh_forest import (
    ForestConfig,
    find_candidate_pairs,
    build_forest_entries,
)
from tillroll.llm.shingles import MinHasher, iter_shingle_sets
from tillroll.llm.workers import prepare_workers
from tillroll.operators.components import connected_components
from tillroll.operators.joins import lookup_join
from tillroll.sources.scratch import compact, stage

_SKETCH_TYPE = pa.struct(
    {"n_shingles": pa.int64(), "digest": pa.binary(), "signature": pa.binary()}
)


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    forest: ForestConfig = ForestConfig(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each row of `docs`.

    `component_id` is the smallest id in the row's connected component, and `kept` is true if that
    is the row's own id. `block_shingles` controls per-task memory for set comparisons and does not
    affect the result.

    Texts that are null or have no words are never linked. Identical rows count as duplicates and
    are all returned. Matching is based on text, so sharing an id does not link rows. A null id is
    the `component_id` only if the group has no other id. Other columns are ignored, and empty input
    yields no rows.
    """
    component_id = F.coalesce("first.doc_id", "doc_id")
    return _with_group_representative(docs, similarity, forest, block_shingles).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    forest: ForestConfig = ForestConfig(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Keep the row with the smallest id in each group from `find_near_duplicate_groups`.

    Exactly one row is kept per group, even if that id or the entire row is duplicated. Documents
    with no words are always kept. All columns are preserved.
    """
    decisions = compact(
        _with_group_representative(docs, similarity, forest, block_shingles)
        .where(F.col("first").isNotNull())
        .groupBy("key", (F.col("key") == F.col("first.key")).alias("stays"))
        .count()
        .where(~F.col("stays") | (F.col("count") > 1))
    )
    unique_docs = join_decisions(docs, row_key(), decisions.select("key"), "left_anti")
    duplicate_keys = decisions.where("stays").select("key")
    if duplicate_keys.isEmpty():
        return unique_docs
    key_col = unique_column_name(docs, "_key")
    exact_duplicates = join_decisions(
        docs, row_key(), duplicate_keys, "left_semi"
    ).withColumn(key_col, row_key())
    return unique_docs.union(exact_duplicates.dropDuplicates([key_col]).drop(key_col))


def _with_group_representative(
    docs: DataFrame,
    similarity: SimilarityConfig,
    forest: ForestConfig,
    block_shingles: int,
) -> DataFrame:
    """Return each row's `key`, `doc_id`, `n_shingles` and group representative (`first`), if any."""
    prepare_workers(docs.sparkSession)
    docs = docs.select("doc_id", "text", row_key().alias("key"))
    with_sketch = docs.withColumn("sketch", _compute_sketch(similarity, forest))
    sketches = stage(with_sketch.select("key", "doc_id", "sketch.*"), "signatures")
    by_digest = sketches.where(F.col("n_shingles") > 0).groupBy("digest")
    set_key = F.min("key").alias("key")

    signatures = by_digest.agg(set_key, F.first("signature").alias("signature"))
    entries = stage(build_forest_entries(signatures, forest), "forest")
    labels = _label_components(docs, entries, similarity, forest, block_shingles)

    representative = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key")).alias(
        "first"
    )
    duplicate_sets = compact(
        by_digest.agg(set_key, representative, F.count("*").alias("copies"))
        .join(labels, "key", "left")
        .where((F.col("copies") > 1) | F.col("label").isNotNull())
        .select("digest", F.coalesce("label", "key").alias("label"), "first")
    )
    representatives = compact(
        duplicate_sets.groupBy("label").agg(F.min("first").alias("first"))
    )
    digest_lookup = compact(
        lookup_join(duplicate_sets.drop("first"), representatives, ["label"]).drop(
            "label"
        )
    )
    return lookup_join(sketches.drop("signature"), digest_lookup, ["digest"])


def _label_components(
    docs: DataFrame,
    entries: DataFrame,
    similarity: SimilarityConfig,
    forest: ForestConfig,
    block_shingles: int,
) -> DataFrame:
    """Return each linked set's `key` and component `label`, which is one of the component's keys."""
    candidate_keys = compact(entries.select("key").distinct())
    texts = join_decisions(
        docs.drop("doc_id"), F.col("key"), candidate_keys, "left_semi"
    ).distinct()
    n_shingles = F.size(similarity.shingles("text")).cast("long")
    texts = stage(texts.withColumn("n_shingles", n_shingles), "texts")

    links = verify_candidate_pairs(
        find_candidate_pairs(entries, forest), texts, similarity
    )
    components = connected_components(links)
    labelled_entries = entries.join(
        components.toDF("key", "label"), "key", "left"
    ).select("root", "key", F.coalesce("label", "key").alias("label"))
    remaining_links = compact(
        find_remaining_links(
            compact(labelled_entries), texts, similarity, block_shingles
        )
    )
    if not remaining_links.isEmpty():
        components = connected_components(remaining_links.union(components))
    return components.toDF("key", "label")


def _compute_sketch(similarity: SimilarityConfig, forest: ForestConfig) -> Column:
    """Compute the size, 128-bit digest and MinHash signature of the shingle set of each `text`."""
    min_hasher = MinHasher(forest.signature_length)

    @F.arrow_udf(from_arrow_type(_SKETCH_TYPE))
    def sketch(texts: pa.Array) -> pa.Array:
        shingle_sets = iter_shingle_sets(texts, similarity.n_words)
        return pa.array(
            [(len(s), xxhash.xxh3_128_digest(s), min_hasher(s)) for s in shingle_sets],
            _SKETCH_TYPE,
        )

    return sketch("text")
