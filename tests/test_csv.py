"""Tests for CSV input and output, using Python's `csv` module as the reference."""

import csv
import io
import math
import re
import statistics
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.support import assert_rows, connect_duckdb, collect_rows, settings
from tillroll.plans import queries
from tillroll.plans.csv_splitting import split_csv
from tillroll.schemas import CATALOG_FILE_SCHEMA, SchemaError
from tillroll.sources.csv_input import (
    ALL_MISSING_TOKENS,
    ORDER_COLUMNS,
    csv_scan,
    number_records,
)
from tillroll.sources.csv_output import CRLF, LF, csv_sink, read_export
from tillroll.sources.tables import small_table

NULL_MARKERS = {"", "NA", "N/A", "NULL", "null", "NaN", "None"}
PARSERS = {
    "bigint": lambda text: int(text) if re.fullmatch(r"[+-]?\d+", text) else None,
    "double": lambda text: (
        float(text) if re.fullmatch(r"[+-]?[\d.]+(e\d+)?", text) else None
    ),
    "boolean": lambda text: {"true": True, "false": False}.get(text.lower()),
    "string": lambda text: text,
}


def archived_records(data_dir: str) -> list[tuple[int, int, list[str]]]:
    """Return the file ID, record number and raw fields of every archived record, in file order."""
    result = []
    files = connect_duckdb(data_dir).sql(
        "SELECT file_id, content FROM product_files ORDER BY 1"
    )
    for file_id, content in files.fetchall():
        lines = list(io.StringIO(content, newline=""))
        reader = csv.reader(lines)
        _, *records = (
            fields for fields in reader if lines[reader.line_num - 1].strip(" \r\n")
        )
        result += [
            (file_id, record_no, fields) for record_no, fields in enumerate(records, 1)
        ]
    return result


def archived_fields(data_dir: str) -> list[tuple[int, int, list[str | None]]]:
    """Return archived records padded or truncated to nine fields, with missing values as None."""
    return [
        (
            *record_key,
            [
                None if text in NULL_MARKERS else text
                for text in (fields + [""] * 9)[:9]
            ],
        )
        for *record_key, fields in archived_records(data_dir)
    ]


def parse_fields(fields: list[str | None]) -> dict:
    return {
        field.name: (
            None if text is None else PARSERS[field.dataType.simpleString()](text)
        )
        for field, text in zip(CATALOG_FILE_SCHEMA, fields)
    }


def read_parts(output_dir: Path) -> list[list[list[str]]]:
    texts = (
        part.read_bytes().decode() for part in sorted(output_dir.glob("part-*.csv"))
    )
    return [list(csv.reader(io.StringIO(text, newline=""))) for text in texts]


def write_files(input_dir: Path, *contents: str) -> str:
    input_dir.mkdir()
    for index, content in enumerate(contents):
        (input_dir / f"delivery [{index}].csv").write_bytes(content.encode())
    return str(input_dir)


class TestScan:
    @pytest.mark.parametrize("multiline", [True, False])
    @pytest.mark.parametrize("line_sep", [LF, CRLF])
    def test_skips_blank_lines_unless_quoted(
        self, spark, tmp_path, multiline, line_sep
    ):
        lines = ["only", "a ", "   ", "", '"   "', '""', "only", "b,surplus", " "]
        input_dir = write_files(tmp_path / "in", line_sep.join(lines))
        with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 2}):
            scanned = csv_scan(spark, input_dir, multiline=multiline, with_order=True)
            numbered = number_records(scanned, multiline).select("record_no", "only")
            assert_rows(
                numbered, [(1, "a "), (2, "   "), (3, None), (4, "only"), (5, "b")]
            )
            assert scanned.count() == 5

    def test_missing_tokens_are_configurable(self, spark, tmp_path):
        input_dir = write_files(tmp_path / "in", "n\r\n1\r\nnan\r\n#N/A\r\n")
        assert csv_scan(spark, input_dir).dtypes == [("n", "string")]
        records = csv_scan(spark, input_dir, missing_tokens=ALL_MISSING_TOKENS)
        assert_rows(records, [(1,), (None,), (None,)])

    def test_single_mismatched_value_widens_inferred_type(self, spark, tmp_path):
        header = "id,size.cm,flag,note,nothing\n"
        input_dir = write_files(
            tmp_path / "in",
            f"{header}1,2,TRUE,3,\n",
            "",
            f'{header}"NA",2.5,false,2017-01-01\n',
        )
        records = csv_scan(spark, input_dir)
        inferred_types = [dtype for _, dtype in records.dtypes]
        assert inferred_types == ["bigint", "double", "boolean", "string", "bigint"]
        assert_rows(
            records, [(1, 2.0, True, "3", None), (None, 2.5, False, "2017-01-01", None)]
        )

    def test_preserves_record_order_across_file_splits(self, spark, tmp_path):
        sizes = (300, 1000)
        contents = (
            "file,n\n" + "".join(f"{n},{i + 1}\n" for i in range(n)) for n in sizes
        )
        input_dir = write_files(tmp_path / "in", *contents)
        with settings(spark, {"spark.sql.files.maxPartitionBytes": 1000}):
            numbered = number_records(
                csv_scan(spark, input_dir, multiline=False, with_order=True)
            )
        assert numbered.select("_file", "_split").distinct().count() > 8
        ordered = numbered.orderBy(*ORDER_COLUMNS).select("file", "n", "record_no")
        assert collect_rows(ordered) == [
            (size, i + 1, i + 1) for size in sizes for i in range(size)
        ]

    def test_resolves_schema_columns_by_name(self, spark, tmp_path):
        input_dir = write_files(tmp_path / "in", "b,extra,a\n1,x,2\n")
        assert_rows(
            csv_scan(spark, input_dir, StructType.fromDDL("a int, b string")),
            [(2, "1")],
        )
        with pytest.raises(SchemaError, match="absent"):
            csv_scan(spark, input_dir, StructType.fromDDL("a int, absent int"))

    def test_rejects_files_with_mismatched_headers(self, spark, tmp_path):
        input_dir = write_files(tmp_path / "in", "a,b\n1,2\n", "b,a\n2,1\n")
        with pytest.raises(Exception, match="the header is not"):
            csv_scan(spark, input_dir).collect()


@pytest.mark.parametrize("line_sep", [LF, CRLF])
class TestSink:
    def test_special_characters_round_trip(self, spark, tmp_path, line_sep):
        texts = [" padded ", "a,b", 'say "hi"', '"', "two\nlines\n", "back\\", '\\"']
        texts += ["NA", "#1", "é🌲"]
        rows = [(text, i, 12345678.9, date(2017, 1, 2)) for i, text in enumerate(texts)]
        ddl = "`text, quoted` string, n int, x double, day date"
        df = small_table(spark, [*rows, ("", 99, math.nan, None)], ddl)
        csv_sink(df, str(tmp_path), ["n"], line_sep)

        read_back = read_export(spark, str(tmp_path), df.schema, line_sep)
        assert_rows(read_back, [*rows, (None, 99, None, None)])
        assert [row[0] for part in read_parts(tmp_path) for row in part[1:]] == [
            *texts,
            "",
        ]
        last_part = max(tmp_path.glob("part-*.csv")).read_bytes().decode()
        assert last_part.startswith(f'"text, quoted",n,x,day{line_sep}')
        assert last_part.endswith(f"{line_sep},99,,{line_sep}")

    @pytest.mark.usefixtures("like_a_cluster")
    def test_overwrites_previous_export_with_sorted_part_files(
        self, spark, tmp_path, line_sep
    ):
        csv_sink(spark.range(5000), str(tmp_path), line_sep=line_sep)
        unsorted = spark.range(1000).select((F.col("id") * 7 % 1000).alias("n"))
        csv_sink(unsorted, str(tmp_path), ["n"], line_sep)
        parts = read_parts(tmp_path)
        assert len(parts) > 1 and all(part[0] == ["n"] for part in parts)
        assert [int(n) for part in parts for (n,) in part[1:]] == list(range(1000))

    def test_writes_header_for_empty_table(self, spark, tmp_path, line_sep):
        csv_sink(spark.range(0), str(tmp_path), ["id"], line_sep)
        assert read_parts(tmp_path) == [[["id"]]]

    def test_does_not_overwrite_directory_with_unrelated_files(
        self, spark, tmp_path, line_sep
    ):
        (tmp_path / "notes.txt").write_text("keep me")
        with pytest.raises(FileExistsError, match="notes.txt"):
            csv_sink(spark.range(1), str(tmp_path), line_sep=line_sep)
        assert (tmp_path / "notes.txt").exists()


@pytest.mark.parametrize("line_sep", [LF, CRLF])
def test_splits_large_file_on_record_boundaries(spark, tmp_path, line_sep):
    texts = [
        "plain",
        'a "b", c',
        "two\nlines",
        '"\n\n"',
        "7,like,a record\n" * 3,
        "é\n" * 400,
    ]
    rows = [(str(n), texts[n % 6], texts[n % 5]) for n in range(60)]
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_sep).writerows(
        [("n", "first", "second"), *rows]
    )
    source = tmp_path / "large.csv"
    target = tmp_path / "pieces"
    source.write_bytes(buffer.getvalue().removesuffix(line_sep).encode())

    with settings(spark, {"spark.sql.files.maxPartitionBytes": 500}):
        split_csv(spark, str(source), str(target))
    assert len(list(target.glob("piece=*/part-*"))) >= 10
    schema = StructType.fromDDL("n string, first string, second string")
    records = csv_scan(spark, str(target), schema, with_order=True)
    assert collect_rows(records.orderBy(*ORDER_COLUMNS).select(*schema.names)) == rows
