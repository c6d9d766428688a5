"""Compare built-in queries with reference SQL on sample, edge-case, all-null and empty tables."""

import re
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from tests.support import assert_matches_sql
from tillroll.queries import all_queries, all_sql

QUERIES, SQL = all_queries(), all_sql()
QUERY_DOCS = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
    encoding="utf-8"
)
DOCUMENTED_COLUMNS = dict(
    re.findall(r"^\| `(\w+)` \|.*\| (.*) \|$", QUERY_DOCS, re.MULTILINE)
)


def run_documented_query(spark, name: str, data_dir: str) -> DataFrame:
    result_df = QUERIES[name](spark, data_dir)
    assert ", ".join(map(" ".join, result_df.dtypes)) == DOCUMENTED_COLUMNS[name]
    return result_df


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dirs) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected comparisons concurrently, since one small query leaves most cores idle."""

    def compare_with_sql(name: str, kind: str) -> None:
        data_dir = data_dirs[kind]
        assert_matches_sql(
            run_documented_query(spark, name, data_dir), SQL[name], data_dir
        )

    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["kind"])
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(compare_with_sql, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("kind", ["sample", "odd", "null", "empty"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_reference_sql(comparisons, name, kind):
    comparisons[name, kind].result()


def test_every_sql_statement_has_registered_query():
    assert set(SQL) <= set(QUERIES)
