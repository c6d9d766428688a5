"""Test generic operators against brute force, covering skewed data and large-input code paths."""

import itertools
import math
import random
import statistics
from collections import Counter, defaultdict
from decimal import Decimal
from unittest import mock

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows, collect_rows, settings, count_shuffled_rows
from tillroll.operators import bit_sets, cooccurrence, dedup, derive, missing, profiling
from tillroll.operators.components import connected_components
from tillroll.operators.joins import (
    fits_broadcast,
    build_hot_key_predicate,
    lookup_join,
)
from tillroll.operators.quantiles import exact_median, group_medians, order_statistics
from tillroll.operators.ranking import cumulative_share, rank_descending
from tillroll.operators.sampling import stratified_sample
from tillroll.schemas import SchemaError
from tillroll.sources.tables import small_table


class TestLookupJoin:
    @pytest.mark.parametrize(
        ("threshold", "sparse"), [("10MB", False), (-1, False), (-1, True)]
    )
    @pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
    def test_broadcast_and_skew_joins_match_brute_force(
        self, spark, how, threshold, sparse
    ):
        keys = ["hot"] * 200 + [None] * 100 + [f"k{i}" for i in range(100)]
        values = {"hot": 1, None: 2, "k1": 3, "unused": 4}
        df = small_table(spark, [(key,) for key in keys], "key string")
        lookup_df = small_table(spark, values.items(), "key string, value int")
        expected = {
            "inner": [(key, values[key]) for key in keys if key in values],
            "left": [(key, values.get(key)) for key in keys],
            "left_semi": [(key,) for key in keys if key in values],
            "left_anti": [(key,) for key in keys if key not in values],
        }
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
            assert_rows(lookup_join(df, lookup_df, ["key"], how, sparse), expected[how])

    @pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
    def test_sparse_join_shuffles_few_unmatched_rows(self, spark, like_a_cluster, how):
        df = spark.range(20_000).selectExpr("id", "id AS _word", "'x' AS `a.b`")
        lookup_df = spark.range(0, 20_000, 100).selectExpr(
            "int(id) AS id", "array(id) AS value"
        )
        joined_df = lookup_join(df, lookup_df, ["id"], how, sparse=True)
        assert 400 <= count_shuffled_rows(joined_df) < 1000
        assert_rows(joined_df, df.join(lookup_df, "id", how).collect())

    def test_bit_set_false_positives_do_not_affect_results(self, spark, like_a_cluster):
        df = spark.range(1000)
        lookup_df = spark.range(0, 1000, 10)
        with mock.patch.object(bit_sets, "_WORDS", 2):
            unmatched_df = lookup_join(df, lookup_df, ["id"], "left_anti", sparse=True)
        assert_rows(unmatched_df, [(n,) for n in range(1000) if n % 10])

    def test_identical_hot_key_rows_are_spread_across_partitions(
        self, spark, like_a_cluster
    ):
        ids_df = spark.range(30_000, numPartitions=32)
        df = ids_df.select(
            F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id")).alias("id")
        )
        joined_df = lookup_join(df, ids_df, ["id"])
        sizes = [
            size
            for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
        assert sum(sizes) == 30_000
        assert max(sizes) < 30_000 / 4

    def test_mildly_skewed_and_null_keys_are_hot_with_many_partitions(self, spark):
        ids_df = spark.range(400_000)
        join_key = F.when(F.col("id") % 200 == 0, 0).when(
            F.col("id") % 5000 != 1, F.col("id")
        )
        df = ids_df.select(join_key.alias("id"))
        with settings(spark, {"spark.sql.shuffle.partitions": 1000}):
            hot_keys_df = (
                df.filter(build_hot_key_predicate(df, ["id"])).groupBy("id").count()
            )
            assert_rows(hot_keys_df, [(0, 2000), (None, 80)])
            assert build_hot_key_predicate(ids_df, ["id"]) is None

    def test_fits_broadcast_measures_bytes_not_rows(self, spark):
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
            assert fits_broadcast(spark.range(100))
            assert not fits_broadcast(
                spark.range(2).selectExpr("repeat('x', 6000) AS text")
            )


class TestQuantiles:
    @pytest.mark.parametrize(
        ("dtype", "values"),
        [
            ("double", [4.0, 5.0]),
            ("double", [-1.0, -0.0, 0.0, 1e-300, math.inf, -math.inf, 1e300]),
            ("double", [1 + i * 2**-50 for i in range(500)] + [1.001] * 10),
            (
                "bigint",
                [2**62 + i for i in range(0, 2**20, 2**11)] + [-(2**63), 2**63 - 1],
            ),
            ("decimal(18,4)", [Decimal(10**17 + i**3).scaleb(-4) for i in range(1000)]),
            (
                "decimal(18,4)",
                [Decimal(i).scaleb(-4) for i in [*range(-600, 0), *[7] * 300]],
            ),
        ],
    )
    def test_exact_median(self, spark, dtype, values):
        df = small_table(spark, [(value,) for value in [*values, None]], f"x {dtype}")
        assert exact_median(df, "x") == statistics.median(values)

    def test_medians_ignore_nan(self, spark):
        rows = [("a", math.nan), ("a", 1.0), ("b", math.nan)]
        df = small_table(spark, rows, "k string, x double")
        assert exact_median(df, "x") == 1.0
        assert exact_median(df.filter("k = 'b'"), "x") is None
        assert_rows(group_medians(df, ["k"], "x", "median"), [("a", 1.0)])

    def test_order_statistics_handles_dense_and_repeated_values(
        self, spark, like_a_cluster
    ):
        rng = random.Random(2)
        groups = {
            None: [10**15 + rng.randrange(1000) for _ in range(400)]
            + [10**15 + 10**12],
            "hot": [5] * 600 + [rng.randrange(-999, 999) for _ in range(700)],
            "single": [-3],
        }
        rows = [(key, value) for key, values in groups.items() for value in values]
        ranks = {"lowest": lambda n: F.lit(1), "q3": lambda n: F.ceil(3 * n / 4)}
        stats_df = order_statistics(
            small_table(spark, rows, "k string, x bigint"), ["k"], "x", ranks
        )
        assert_rows(
            stats_df,
            [
                (k, min(xs), sorted(xs)[math.ceil(3 * len(xs) / 4) - 1])
                for k, xs in groups.items()
            ],
        )


@pytest.mark.usefixtures("like_a_cluster")
class TestRanking:
    def test_ties_share_rank_across_range_partitions(self, spark):
        amounts = [50.0] * 500 + [None] * 200 + [float(i % 100) for i in range(300)]
        df = small_table(spark, enumerate(amounts), "id int, amount double")
        non_null = [amount for amount in amounts if amount is not None]
        expected = [
            (
                i,
                amount,
                (
                    None
                    if amount is None
                    else 1 + sum(other > amount for other in non_null)
                ),
            )
            for i, amount in enumerate(amounts)
        ]
        assert_rows(rank_descending(df, "amount", "id", "rank"), expected)

    def test_cumulative_share_accumulates_across_range_partitions(self, spark):
        rows = [(i, Decimal(max(i % 50, 20))) for i in range(600)]
        ranked = sorted(rows, key=lambda row: (-row[1], row[0]))
        cumsum = list(itertools.accumulate(amount for _, amount in ranked))
        expected = [
            (*row, i + 1, float(cumsum[i] / cumsum[-1])) for i, row in enumerate(ranked)
        ]
        df = small_table(spark, rows, "id int, amount decimal(28,4)")
        assert_rows(cumulative_share(df, "amount", "id"), expected)


class TestConnectedComponents:
    def test_finds_chain_and_star_components_spanning_batches(self, spark):
        nodes = [f"n{i}" for i in range(3000)]
        random.Random(3).shuffle(nodes)
        chain = nodes[:1500]
        star = nodes[1500:2900]
        pair_nodes = nodes[2900:]
        pairs = list(zip(pair_nodes[::2], pair_nodes[1::2]))
        edges = [
            *itertools.pairwise(chain),
            *((star[0], leaf) for leaf in star),
            *pairs * 2,
        ]
        edges_df = small_table(spark, edges, "source string, target string")

        members = defaultdict(list)
        with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 500}):
            for node, component in connected_components(
                edges_df, edges_per_step=500
            ).collect():
                members[component].append(node)
        assert sorted(map(sorted, members.values())) == sorted(
            map(sorted, [chain, star, *pairs])
        )
        assert all(component in group for component, group in members.items())


class TestFrequentPairs:
    @pytest.mark.usefixtures("like_a_cluster")
    @pytest.mark.parametrize(
        ("min_shared", "light_baskets"), [(1, 4), (2, 3), (3, 4), (3, 0)]
    )
    def test_matches_brute_force_for_mixed_basket_sizes(
        self, spark, min_shared, light_baskets
    ):
        rng = random.Random(4)
        sizes = [120, 60, 30, 30, 30, 12, 9, *[4, 3, 2, 1] * 30]
        baskets = [rng.choices(range(50), k=size) for size in sizes]
        rows = [
            (basket, item) for basket, items in enumerate(baskets) for item in items
        ]
        item_counts = Counter(item for items in baskets for item in set(items))
        pair_counts = Counter(
            pair
            for items in baskets
            for pair in itertools.combinations(sorted(set(items)), 2)
        )
        df = small_table(spark, rows, "basket int, item int")
        assert_rows(
            cooccurrence.frequent_pairs(df, min_shared, 4, light_baskets),
            [
                (a, b, item_counts[a], item_counts[b], pair_count, len(baskets))
                for (a, b), pair_count in pair_counts.items()
                if pair_count >= min_shared
            ],
        )

    def test_prunes_candidate_pairs_for_large_overlapping_baskets(
        self, spark, monkeypatch
    ):
        rng = random.Random(5)
        baskets = [set(rng.sample(range(30_000), 450)) for _ in range(100)]
        rows = [
            (basket, item) for basket, items in enumerate(baskets) for item in items
        ]
        overlap_counts = Counter(
            pair
            for basket_a, basket_b in itertools.combinations(baskets, 2)
            for pair in itertools.combinations(sorted(basket_a & basket_b), 2)
        )
        count_pairs = mock.Mock(wraps=cooccurrence._count_pairs)
        monkeypatch.setattr(cooccurrence, "_count_pairs", count_pairs)

        pairs_df = cooccurrence.frequent_pairs(
            small_table(spark, rows, "basket int, item int"), 3
        )
        expected = [
            pair
            for pair, n_basket_pairs in overlap_counts.items()
            if n_basket_pairs >= 3
        ]
        assert_rows(pairs_df.select("item_a", "item_b"), expected)
        # Enumerating every item pair in these baskets would produce ten million rows.
        candidates = collect_rows(
            count_pairs(*count_pairs.call_args.args).drop("proposed")
        )
        assert set(candidates) <= overlap_counts.keys() and len(candidates) < 25_000

    def test_counts_oversized_baskets_without_enumerating_pairs(self, spark):
        # Each oversized basket has five billion item pairs, and every item is in three baskets,
        # so none can be pruned by minimum support.
        items_df = spark.range(100_000).withColumnRenamed("id", "item")
        small_basket_id = F.greatest("item", F.lit(1))
        memberships_df = items_df.select(
            F.explode(F.array(F.lit(-1), F.lit(-2), small_basket_id)).alias("basket"),
            "item",
        )
        assert_rows(
            cooccurrence.frequent_pairs(memberships_df, 3), [(0, 1, 3, 3, 3, 100_001)]
        )


class TestStratifiedSample:
    @pytest.fixture
    def rows(self):
        return (
            [("big", i) for i in range(2000)]
            + [("big", -1)] * 1000
            + [(None, 1), (None, 1)]
        )

    def test_duplicate_rows_are_sampled_individually(self, spark, rows):
        df = small_table(spark, rows, "k string, x int")
        sample_counts = Counter(collect_rows(stratified_sample(df, ["k"], 30, seed=1)))
        assert sample_counts.pop((None, 1, 2, 1.0)) == 2
        assert sample_counts.pop(("big", -1, 3000, 100.0)) == 10
        assert sorted(sample_counts.values()) == [1] * 20

    def test_depends_on_seed_but_not_row_order_or_partitioning(self, spark, rows):
        def draw_sample(ordered_rows, seed):
            df = small_table(spark, ordered_rows, "k string, x int")
            return Counter(collect_rows(stratified_sample(df, ["k"], 2, seed)))

        baseline = draw_sample(rows, seed=1)
        assert draw_sample(rows, seed=2) != baseline
        with settings(spark, {"spark.sql.shuffle.partitions": 300}):
            assert draw_sample(rows[::-1], seed=1) == baseline

    def test_samples_rows_uniformly(self, spark):
        values = [0, 0, 0, 1, 2, 3, 4]
        df = small_table(spark, itertools.product(range(3500), values), "k int, x int")
        counts = dict(
            stratified_sample(df, ["k"], 2, seed=1).groupBy("x").count().collect()
        )
        assert counts == pytest.approx(
            {x: 1000 * values.count(x) for x in values}, rel=0.1
        )


class TestRowOperators:
    def test_dedup_keeps_entire_first_row_and_groups_null_keys(self, spark):
        rows = [
            (3, 1, "later"),
            (1, 1, None),
            (5, None, "kept"),
            (6, None, "dropped"),
            (2, 2, "x"),
        ]
        df = small_table(spark, rows, "place int, key int, value string")
        deduped_df = dedup.dedup_keep_first(df, ["key"], ["place"])
        assert_rows(deduped_df, [(1, 1, None), (5, None, "kept"), (2, 2, "x")])
        assert_rows(
            dedup.dedup_keep_first(deduped_df, ["key"], ["place"]), deduped_df.collect()
        )
        assert_rows(dedup.duplicate_count(df, ["key"]), [(2,)])

    @pytest.mark.parametrize(
        ("dtype", "values", "filled_type", "median"),
        [
            ("bigint", [4, 5], "double", 4.5),
            (
                "decimal(5,2)",
                [Decimal("0.01"), Decimal("0.02")],
                "decimal(6,3)",
                Decimal("0.015"),
            ),
        ],
    )
    def test_fill_median_widens_column_type(
        self, spark, dtype, values, filled_type, median
    ):
        df = small_table(spark, [(value,) for value in [*values, None]], f"x {dtype}")
        filled_df = missing.fill_median(df, "x")
        assert filled_df.dtypes == [("x", filled_type)]
        assert [x for (x,) in filled_df.collect()] == [*values, median]

    def test_all_missing_group_falls_back_to_overall_median(self, spark):
        rows = [(None, 1.0), (None, None), ("a", 4.0), ("b", math.nan)]
        df = small_table(spark, rows, "k string, x double")
        filled_df = missing.fill_median_by_group(df, "x", ["k"])
        expected = [
            (None, 1.0, "given"),
            (None, 1.0, "k"),
            ("a", 4.0, "given"),
            ("b", 2.5, "overall"),
        ]
        assert_rows(filled_df, expected)

    def test_null_handling_supports_special_characters_in_column_names(self, spark):
        df = small_table(
            spark, [(math.nan, ""), (1.0, "NA")], "`a.b` double, `n``x` string"
        )
        assert_rows(profiling.null_counts(df), [("a.b", 1), ("n`x", 0)])
        assert_rows(missing.drop_missing(df, df.columns), [(1.0, "NA")])

    def test_line_total_is_null_on_overflow(self, spark):
        df = small_table(
            spark, [(2**62, 2), (7, 3), (None, 1)], "price bigint, quantity bigint"
        )
        totals_df = derive.line_total(df, "price", "quantity").select("total_amount")
        assert collect_rows(totals_df) == [(None,), (21,), (None,)]

    def test_select_columns_reports_all_missing_columns(self, spark):
        with pytest.raises(SchemaError, match=r"\['title', 'rating'\]"):
            derive.select_columns(spark.range(1), ["id", "title", "rating"])
