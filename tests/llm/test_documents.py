import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows, count_shuffled_rows
from tillroll.functions.columns import unique_column_name
from tillroll.llm import documents
from tillroll.llm.documents import hash_sample, join_decisions, row_key


def test_hash_sample_selects_lowest_hashes_regardless_of_partitioning(spark):
    expected = spark.range(50_000).orderBy(F.xxhash64("id")).take(200)
    for n_partitions in (1, 13):
        assert_rows(
            hash_sample(spark.range(50_000, numPartitions=n_partitions), 200), expected
        )
    assert_rows(hash_sample(spark.range(2).union(spark.range(2)), 200), [(0,), (1,)])


@pytest.mark.parametrize(
    ("how", "size"), [("left", 9000), ("left_semi", 90), ("left_anti", 8910)]
)
def test_non_broadcast_join_shuffles_only_matched_documents(
    spark, monkeypatch, how, size
):
    monkeypatch.setattr(documents, "MAX_BROADCAST_KEYS", 0)
    docs = spark.range(9000).selectExpr("id AS doc_id", "string(id) AS text")
    decisions = docs.filter("doc_id % 100 = 0").select(row_key().alias("key"))
    joined = join_decisions(docs, row_key(), decisions, how)
    assert count_shuffled_rows(joined) < 500
    assert joined.count() == size


def test_unique_column_name_avoids_case_insensitive_collisions(spark):
    assert (
        unique_column_name(
            spark.range(1).toDF("KEY").withColumn("key_", F.lit(1)), "key"
        )
        == "key__"
    )
