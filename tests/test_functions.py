"""Tests for column expressions. All malformed input strings are synthetic."""

import itertools
import random
import re
from collections import Counter
from datetime import date
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tests.support import collect_rows
from tillroll.functions.columns import is_empty, is_not_blank
from tillroll.functions.dates import order_date_between, order_day, order_month
from tillroll.functions.draws import content_hash, keyed_randint
from tillroll.functions.money import sum_money, rounded_ratio, sum_units
from tillroll.sources.tables import small_table


def evaluate(spark, ddl, inputs, expression) -> dict:
    df = small_table(spark, [(value,) for value in inputs], ddl)
    return dict(df.select("*", expression).collect())


def parse_iso_date(text: str) -> date | None:
    try:
        return (
            date.fromisoformat(text[:10])
            if re.match(r"\d{4}-\d\d-\d\d", text, re.A)
            else None
        )
    except ValueError:
        return None


def test_order_day_accepts_only_valid_iso_dates(spark):
    inputs = {
        "",
        "2017",
        "2017-3-5",
        "0000-01-01",
        "0001-01-01",
        "2017-02-29",
        "2016-02-29T10:00",
    }
    chars = "01 -+T\t:x\N{ARABIC-INDIC DIGIT THREE}"
    for positions in itertools.combinations(range(10), 2):
        for replacements in itertools.product(chars, repeat=2):
            mutated = list("2017-11-21")
            for position, char in zip(positions, replacements):
                mutated[position] = char
            inputs.add("".join(mutated))
    assert evaluate(spark, "order_date string", inputs, order_day()) == {
        text: parse_iso_date(text) for text in inputs
    }


def test_order_month_is_null_for_invalid_date(spark):
    expected = {"2017-02-28 10:00": "2017-02", "2017-02-30": None, None: None}
    assert evaluate(spark, "order_date string", expected, order_month()) == expected


def test_order_date_between_includes_full_start_and_end_days(spark):
    expected = {
        "2016-12-31 23:59:59": False,
        "2017-01-01": True,
        "2017-02-30": False,
        "2017-12-31T23:59:59": True,
        "2017-12-31\N{EVERGREEN TREE}": True,
        "2018-01-01": False,
    }
    in_2017 = order_date_between(date(2017, 1, 1), date(2017, 12, 31))
    assert evaluate(spark, "order_date string", expected, in_2017) == expected


def test_spaces_are_blank_but_not_empty(spark):
    checks = F.struct(is_empty("text"), is_not_blank("text"))
    assert evaluate(spark, "text string", [None, "", "  ", "\t", " a"], checks) == {
        None: (True, False),
        "": (True, False),
        "  ": (False, False),
        "\t": (False, True),
        " a": (False, True),
    }


def test_money_is_rounded_once_after_summing(spark):
    rows = [("up", "0.0025"), ("up", "1.0025"), ("down", "-1.005"), ("flat", "0.0049")]
    df = small_table(
        spark, [(k, Decimal(v)) for k, v in rows], "k string, v decimal(18,4)"
    )
    totals_df = df.groupBy("k").agg(sum_money("v"))
    assert dict(totals_df.collect()) == {"up": 1.01, "down": -1.01, "flat": 0.0}


def test_sum_units_is_null_on_overflow(spark):
    df = small_table(spark, [(2**63 - 1,), (1,)], "units bigint")
    assert collect_rows(df.agg(sum_units("units"))) == [(None,)]


@pytest.mark.parametrize("values", [[2**63 - 1, 1, -5], [-5, 1, 2**63 - 1]])
def test_sum_units_tolerates_intermediate_overflow(spark, values):
    df = small_table(spark, zip(values), "units bigint").coalesce(1)
    assert collect_rows(df.agg(sum_units("units"))) == [(2**63 - 5,)]


@pytest.mark.parametrize("percent", [False, True])
def test_rounded_ratio_matches_exact_arithmetic(spark, percent):
    rng = random.Random(1)
    pairs = [
        (rng.randint(-(10**9), 10**9), rng.randint(-(10**6), 10**6) or 1)
        for _ in range(300)
    ]
    # Exact rounding ties, and values just below a tie that plain decimal division cannot resolve.
    pairs += [
        (1, 200),
        (-1, 200),
        (1, 20_000),
        (5 * 10**17 - 1, 10**20),
        (5 * 10**15 - 1, 10**20),
    ]
    amounts = [
        tuple(Decimal(number).scaleb(-4) for number in pair)
        for pair in [*pairs, (1, 0)]
    ]
    df = small_table(spark, amounts, "a decimal(28,4), b decimal(28,4)")
    ratios_df = df.select("*", rounded_ratio(F.col("a"), F.col("b"), percent=percent))
    with localcontext(prec=80, rounding=ROUND_HALF_UP):
        for a, b, ratio in ratios_df.collect():
            assert ratio == (
                float(round(a * (100 if percent else 1) / b, 2)) if b else None
            )


def test_keyed_randint_is_uniform_and_depends_only_on_seed_and_key(spark):
    def generate_values(num_partitions: int, seed: int) -> dict:
        ids_df = spark.range(10_000, numPartitions=num_partitions)
        return dict(ids_df.select("id", keyed_randint(["id"], 1, 11, seed)).collect())

    counts = Counter(generate_values(1, 42).values())
    assert sorted(counts) == list(range(1, 11))
    assert all(850 < count < 1150 for count in counts.values())
    assert generate_values(1, 42) == generate_values(7, 42) != generate_values(7, 43)


def test_content_hash_distinguishes_null_positions(spark):
    rows = [("a", None), (None, "a"), ("a", ""), ("", "a"), (None, None)]
    df = small_table(spark, rows, "x string, y string")
    assert df.select(content_hash(["x", "y"], 0)).distinct().count() == len(rows)
