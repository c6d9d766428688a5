"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import assert_rows, sample_data_dir
from tillroll.llm import queries
from tillroll.llm.tables import SCHEMAS
from tillroll.sources.tables import small_table, table_path

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "It's  THEY'RE,\n\n'tis 1234.5!  \n trailing  ",
    "Cafe\u0301 \u0301 ΟΔΟΣ İı ß\u00a0 \u0085 \u3000 \u2028x \x1c y \u200b z",
    "日本語のテキスト 한국어 🙂👩‍👩‍👧 \ufeff\x00 \ufffd",
    "a <|endoftext|>  <|startoftext|>b<|ENDOFTEXT|> </w> x</w>",
    "o" * 37 + "!" * 70 + " " * 40 + "hahahahahahahahaha",
]


def random_words(n_words: int, seed: int) -> list[str]:
    """Generate random pseudo-words, varied enough that different seeds share no phrases."""
    rng = random.Random(seed)
    syllables = [
        consonant + vowel for consonant in "bdgklmnprstvz" for vowel in "aeiou"
    ]
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    ]


def substitute_words(
    words: list[str], positions: Iterable[int], suffix: object = ""
) -> str:
    positions = set(positions)
    return " ".join(
        f"new{i}x{suffix}" if i in positions else word for i, word in enumerate(words)
    )


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return small_table(spark, rows, "doc_id bigint, text string")


def with_extra_columns(df: DataFrame, names: str) -> DataFrame:
    """Add a literal column for each of the space-separated `names`, with its name as its value."""
    return df.withColumns({name: F.lit(name) for name in names.split()})


def sample_rows(table: str, scale: str = "sf0.01") -> list[dict]:
    return pq.read_table(table_path(sample_data_dir(scale), table)).to_pylist()


def assert_query_matches_sql(spark: SparkSession, name: str, scale: str) -> None:
    conn = duckdb.connect()
    sf_dir = sample_data_dir(scale)
    for table in SCHEMAS:
        conn.execute(f"CREATE VIEW {table} AS FROM '{table_path(sf_dir, table)}'")
    actual = getattr(queries, name)(spark, sf_dir)
    expected = conn.sql(queries.get_reference_sql(name))
    assert actual.columns == list(expected.columns)
    assert_rows(actual, expected.fetchall())


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
