"""Tests for cleaning, brand matching and stored catalogs, using listings with known results."""

import itertools
import math
from collections import Counter
from datetime import datetime, timedelta

import pytest

from tests.support import (
    assert_rows,
    connect_duckdb,
    make_df,
    make_listing,
    collect_rows,
    update,
)
from tillroll.catalog import diagnostics, queries
from tillroll.catalog.brands import TypoRatios, match_brand_spellings
from tillroll.catalog.cleaning import CleaningRules, clean_products
from tillroll.catalog.drift import catalog_drift
from tillroll.catalog.summaries import brand_summary
from tillroll.plans import catalog_updates
from tillroll.plans.catalog_history import (
    merge_into_history,
    build_product_versions,
    rejects_table,
    store_history,
)
from tillroll.schemas import PRODUCT_COLUMNS
from tillroll.sources.tables import small_table

LISTINGS = [
    make_listing(src_order, **dict(zip(PRODUCT_COLUMNS, values)))
    for src_order, values in enumerate(
        [
            (1, "Alder", 4.5, 10, 2000, "bags"),
            (1, "Alder", 4.8, 20, 2500, "bags"),
            (2, "Birch", 3.0, 5, 3000, "shoes"),
            (2, "Birch", 4.0, 6, 3100, "shoes"),
            (3, "Cedar", math.nan, None, 1500, "tops"),
            (4, None, 5.0, 7, 1800, "tops"),
            (5, "Elm", 4.9, 8, None, "tops"),
            (6, "Fir", 4.2, 9, 1000, "tops"),
            (None, "Gum", 4.1, 1, 1001, "hats"),
            (None, "Hazel", 4.6, 2, 1200, "hats"),
            (7, "Ivy", 3.9, 3, 5000, "hats"),
        ],
        start=1,
    )
]


@pytest.fixture
def listings(spark):
    return make_df(spark, "product_listings", LISTINGS)


class TestCleaning:
    def test_median_includes_dropped_rows_and_dedup_keeps_first_valid_row(
        self, listings
    ):
        assert_rows(
            clean_products(listings, ["src_order"]).select(*PRODUCT_COLUMNS),
            [
                (1, "Alder", 4.5, 10, 2000, "bags"),
                (2, "Birch", 4.0, 6, 3100, "shoes"),
                (3, "Cedar", 4.35, 0, 1500, "tops"),
                (None, "Gum", 4.1, 1, 1001, "hats"),
            ],
        )

    def test_result_is_independent_of_partitioning(self, spark, listings):
        repartitioned = make_df(spark, "product_listings", LISTINGS[::-1]).repartition(
            5
        )
        expected = clean_products(listings, ["src_order"]).collect()
        assert_rows(clean_products(repartitioned, ["src_order"]), expected)

    def test_reports_reason_for_every_rejected_listing(self, listings):
        rejects = diagnostics.cleaning_rejects(
            listings, "src_order", CleaningRules.fit(listings)
        )
        assert_rows(
            rejects.drop("product_id"),
            [
                (2, "duplicate", 1),
                (3, "low_rating", None),
                (6, "missing_title", None),
                (7, "missing_price", None),
                (8, "low_price", None),
                (10, "duplicate", 9),
                (11, "low_rating", None),
            ],
        )

    def test_derived_total_equals_price_times_quantity(self, spark, data_dir):
        rows = queries.derive_amounts(spark, data_dir).collect()
        for _, _, initial_price, price, quantity, total in rows:
            assert price == initial_price
            fits_bigint = price is not None and price * quantity < 2**63
            assert total == (price * quantity if fits_bigint else None)
        counts = Counter(row["quantity"] for row in rows)
        assert counts == pytest.approx(
            dict.fromkeys(range(1, 11), len(rows) / 10), rel=0.4
        )
        quantities = [
            (row["src_order"], row["product_id"], row["quantity"]) for row in rows
        ]
        assert_rows(queries.seeded_randint(spark, data_dir), quantities)


class TestBrands:
    # Title -> (listing count, expected brand, expected match type). The typos are synthetic.
    TITLES = {
        "Café Marlow": (3000, "Café Marlow", "exact"),
        " CAFE\N{COMBINING ACUTE ACCENT}  MARLOW": (2, "Café Marlow", "variant"),
        "cafe-marlow": (1, "Café Marlow", "variant"),
        "Café Malrow": (40, "Café Marlow", "typo"),
        "Café Malro": (1, "Café Marlow", "typo"),
        "afé Marlow": (1, "Café Marlow", "typo"),
        "Café Marlo": (1, "Café Marlow", "typo"),
        "Café Marlowe": (1, "Café Marlow", "typo"),
        "Café Merlow": (1, "Café Marlow", "typo"),
        "Café Harlow": (200, "Café Harlow", "exact"),
        "Studio 54": (50, "Studio 54", "exact"),
        "Studio 55": (1, "Studio 55", "exact"),
        "Oak": (50, "Oak", "exact"),
        "Oat": (1, "Oat", "exact"),
        "NA": (5, None, "none"),
        " ": (1, None, "none"),
        "...": (1, None, "none"),
    }

    def test_merges_variants_and_typos_but_not_established_brands(self, spark):
        titles = [
            title for title, (count, *_) in self.TITLES.items() for _ in range(count)
        ]
        rows = [make_listing(i, title=title) for i, title in enumerate([*titles, None])]
        catalog = make_df(spark, "product_listings", rows)
        spellings = match_brand_spellings(catalog)
        assert_rows(
            spellings, [(title, *rest, n) for title, (n, *rest) in self.TITLES.items()]
        )

        summary = brand_summary(catalog, spellings).filter(
            "brand LIKE 'Café%' OR brand IS NULL"
        )
        assert_rows(
            summary.select("brand", "spellings", "products"),
            [("Café Marlow", 9, 3048), ("Café Harlow", 1, 200), (None, 3, 8)],
        )

    @pytest.mark.parametrize("copies", [1, 3])
    def test_matches_short_names_regardless_of_table_size(self, spark, copies):
        brands = {
            "Puma": 500,
            "Nike": 500,
            "Lavie": 500,
            "Roadster": 100,
            "Nika": 40,
            "Pume": 9,
        }
        typos = {
            "Pumma": "Puma",
            "Nikee": "Nike",
            "Lave": "Lavie",
            "Roadstr": "Roadster",
        }
        titles = [*Counter(brands).elements(), *typos, *typos] * copies
        matched = match_brand_spellings(small_table(spark, zip(titles), "title string"))
        assert_rows(
            matched.select("title", "brand"), [*zip(brands, brands), *typos.items()]
        )

    def test_typos_are_exactly_the_titles_at_edit_distance_one(self, spark):
        brand = "abbcab"
        splits = [(brand[:i], brand[i:]) for i in range(len(brand) + 1)]
        one_edit = {
            a + char + b[n:] for a, b in splits for char in ("", *"abc") for n in (0, 1)
        }
        one_edit |= {a + b[1] + b[0] + b[2:] for a, b in splits[:-2]}
        words = [
            "".join(word)
            for n in (5, 6, 7)
            for word in itertools.product("abc", repeat=n)
        ]
        titles = small_table(
            spark, [(title,) for title in [*words, brand, brand]], "title string"
        )
        typos = match_brand_spellings(titles, TypoRatios(usual=3)).filter(
            "match = 'typo'"
        )
        assert_rows(
            typos.select("title", "brand"),
            [(typo, brand) for typo in one_edit - {brand}],
        )

    def test_detects_typo_at_end_of_very_long_title(self, spark):
        brand = "abc🌲" * 10_000
        titles = small_table(spark, [(brand,)] * 3 + [(brand + "x",)], "title string")
        matched = match_brand_spellings(titles, TypoRatios(usual=3))
        assert_rows(matched.select("match", "listings"), [("exact", 3), ("typo", 1)])

    def test_brand_mapping_is_complete_and_idempotent(self, spark, data_dir):
        rows = queries.match_brand_spellings(spark, data_dir).collect()
        counts = connect_duckdb(data_dir).sql(
            "SELECT title, count(*) FROM product_listings WHERE title IS NOT NULL GROUP BY title"
        )
        assert sorted((row["title"], row["listings"]) for row in rows) == sorted(
            counts.fetchall()
        )
        brands = {row["title"]: row["brand"] for row in rows}
        assert all(
            brands[brand] == brand for brand in brands.values() if brand is not None
        )


class TestStoredCatalogs:
    def test_append_uses_stored_median_and_skips_duplicates(
        self, spark, listings, tmp_path
    ):
        batch = [
            update(1, product_id=1, title="Stored already", rating=4.0),
            update(2, product_id=None, title="Null is stored too", rating=4.0),
            update(3, product_id=7, title="Listed but not kept", rating=None),
            update(4, product_id=7, title="Later in the delivery", rating=4.0),
            *(update(i, rating=1.0) for i in range(10, 20)),
        ]
        catalog_updates.store_premium_catalog(listings, str(tmp_path))
        for _ in range(2):
            updates = make_df(spark, "product_updates", batch)
            merged = catalog_updates.append_new_products(updates, str(tmp_path))
            added = merged.filter("added").select("product_id", "title", "rating")
            assert_rows(added, [(7, "Listed but not kept", 4.35)])
            assert merged.count() == 5

    def test_upsert_ignores_duplicate_and_stale_updates(self, spark, tmp_path):
        def upsert(*rows):
            updates = make_df(spark, "product_updates", rows)
            result = catalog_updates.upsert_catalog(updates, str(tmp_path)).orderBy(
                "product_id"
            )
            return collect_rows(
                result.select("initial_price", "change", "previous_price")
            )

        existing = make_df(
            spark,
            "product_listings",
            [make_listing(1), make_listing(2, rating=math.nan)],
        )
        catalog_updates.store_current_catalog(existing, str(tmp_path))
        batch = [
            update(1, initial_price=None, scraped_at=datetime(2019, 2, 9)),
            update(9, product_id=1, initial_price=1, scraped_at=None),
            update(2, rating=None),
            update(3),
        ]
        expected = [
            (None, "updated", 2000),
            (2000, "unchanged", 2000),
            (2000, "inserted", None),
        ]
        assert upsert(*batch) == expected
        stale = update(
            10, product_id=1, initial_price=5, scraped_at=datetime(2019, 2, 8)
        )
        assert upsert(*batch, stale) == [
            (price, "unchanged", price) for price, *_ in expected
        ]


class TestHistory:
    def test_late_arriving_update_turns_noop_update_into_new_version(
        self, spark, tmp_path
    ):
        def merge(*updates):
            rows = [
                update(update_id, product_id=1, initial_price=price)
                | {"scraped_at": day and datetime(2019, 2, day)}
                for update_id, day, price in updates
            ]
            versions = merge_into_history(
                make_df(spark, "product_updates", rows), str(tmp_path)
            )
            day_exprs = "day(valid_from)", "day(valid_to)"
            return versions.selectExpr("version_no", "initial_price", *day_exprs)

        store_history(
            make_df(spark, "product_listings", [make_listing(1)]), str(tmp_path)
        )
        assert_rows(merge((1, 9, 2000), (2, None, 1)), [(1, 2000, None, None)])
        for _ in range(2):
            expected = [(1, 2000, None, 5), (2, 1500, 5, 9), (3, 2000, 9, None)]
            assert_rows(merge((3, 5, 1400), (4, 5, 1500)), expected)
        assert_rows(
            rejects_table(spark, str(tmp_path)).read().select("update_id"), [(2,)]
        )

    def test_builds_versions_for_hot_key_across_range_partitions(
        self, spark, like_a_cluster
    ):
        timestamps = [
            None,
            *(datetime(2019, 2, 1) + timedelta(minutes=n) for n in range(1, 700)),
        ]
        rows = [
            update(n, product_id=1, initial_price=n // 7, scraped_at=scraped_at)
            for n, scraped_at in enumerate(timestamps)
        ]
        versions = build_product_versions(make_df(spark, "product_updates", rows))
        expected = zip(range(1, 101), timestamps[::7], [*timestamps[7::7], None])
        assert_rows(versions.select("version_no", "valid_from", "valid_to"), expected)


def test_drift_matches_hand_computed_values(spark, like_a_cluster):
    baseline = [
        make_listing(n, rating=rating)
        for n, rating in enumerate([1.0, 2.0, 3.0, 4.0, math.nan])
    ]
    updates = [
        update(1, rating=3.0, title="NA", category=None),
        update(2, rating=5.0, category=None),
    ]
    assert_rows(
        catalog_drift(
            make_df(spark, "product_listings", baseline),
            make_df(spark, "product_updates", updates),
        ),
        [
            ("title", 0.0, 0.0, 1, 0.5),
            ("rating", 0.2, 0.0, 1, 0.5),
            ("ratings_count", 0.0, 0.0, 0, 0.0),
            ("initial_price", 0.0, 0.0, 0, 0.0),
            ("category", 0.0, 1.0, 0, None),
        ],
    )
