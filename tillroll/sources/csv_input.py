"""Read folders of CSV files with header rows.

Quotes inside quoted fields are escaped by doubling, backslashes are literal, and whitespace is
preserved. Fields are read as strings and parsed afterwards, because Spark's CSV reader supports
only one null token and parses numbers leniently.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tillroll.functions.columns import named
from tillroll.functions.parsing import parse
from tillroll.operators.joins import lookup_join
from tillroll.schemas import require_columns
from tillroll.session import unless_configured
from tillroll.sources.filesystem import StoragePath
from tillroll.sources.scratch import materialize, stage

# Tokens that are read as null, whether quoted or not.
MISSING_TOKENS = ("", "NA", "N/A", "NULL", "null", "NaN", "None")
# The default tokens plus the variants written by spreadsheets and DataFrame libraries.
ALL_MISSING_TOKENS = (
    *MISSING_TOKENS,
    *("n/a", "nan", "-NaN", "-nan", "<NA>", "#NA", "#N/A", "#N/A N/A"),
    *("1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"),
)

# Sort keys that restore source order: file path, split offset and row index within the split.
ORDER_COLUMNS = ("_file", "_split", "_place")

# Candidate types for schema inference, in priority order. The fallback is string.
_INFERRED_TYPES = (LongType(), DoubleType(), BooleanType())

_LISTING_PARALLELISM = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_QUOTED_FIELD_PATTERN = r'(?<![^,])"(?:[^"]++|"")*+"'


class InferenceResult(NamedTuple):
    """The inferred schema, row count and per-column non-null counts, computed in one pass."""

    schema: StructType
    n_rows: int
    non_null_counts: list[int]


def csv_scan(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    *,
    multiline: bool = True,
    with_order: bool = False,
    missing_tokens: Sequence[str] = MISSING_TOKENS,
) -> DataFrame:
    """Recursively read the CSV files at `path`. All files must have the same header.

    If `schema` is given, columns are selected by name and unparseable values become null.
    Otherwise, types are inferred from all values, which requires an extra pass.
    `with_order` adds `ORDER_COLUMNS`. If no field contains a line break, disable `multiline` so
    that Spark can split large files. Empty fields and `missing_tokens` become null.
    """
    fields_df = read_fields(spark, path, multiline, schema, missing_tokens)
    typed_df = apply_schema(fields_df, schema or infer_schema(fields_df).schema)
    return typed_df if with_order else typed_df.drop(*ORDER_COLUMNS)


def read_fields(
    spark: SparkSession,
    path: str,
    multiline: bool = True,
    expected_schema: StructType | None = None,
    missing_tokens: Sequence[str] = MISSING_TOKENS,
) -> DataFrame:
    """Read fields as strings, with `missing_tokens` as null, and append `ORDER_COLUMNS`."""
    fields_df = read_raw_fields(spark, path, multiline, expected_schema).drop(
        "_n_fields"
    )
    col_names = fields_df.drop(*ORDER_COLUMNS).columns
    return fields_df.withColumns(
        {
            name: F.when(~named(name).isin(*missing_tokens), named(name))
            for name in col_names
        }
    )


def read_raw_fields(
    spark: SparkSession,
    path: str,
    multiline: bool = True,
    expected_schema: StructType | None = None,
) -> DataFrame:
    """Read fields as unquoted strings (null if empty) and append `_n_fields` and `ORDER_COLUMNS`.

    Short records are padded with nulls, extra fields are ignored, and lines containing only spaces
    are skipped. If there are no data files, column names come from `expected_schema`, if given.
    """
    sample_file = StoragePath(spark, path).any_data_file()
    if sample_file is None:
        header = expected_schema.names if expected_schema else []
    else:
        header = spark.read.csv(
            sample_file.as_pattern(), header=True, escape='"'
        ).columns

    # Spark keeps raw text only for malformed records, so add `_surplus` to make records too short.
    string_fields = [
        StructField(name, StringType()) for name in (*header, "_surplus", "_text")
    ]
    reader = spark.read.options(
        escape='"', columnNameOfCorruptRecord="_text", columnPruning=False
    )
    if multiline:
        # Auto-detecting line endings would also normalise those inside quoted fields.
        reader = reader.options(multiLine=True, lineSep="\n")
    # Cap listing parallelism; by default, Spark would launch one task per subfolder.
    listing_tasks = str(2 * spark.sparkContext.defaultParallelism)
    with unless_configured(spark, {_LISTING_PARALLELISM: listing_tasks}):
        raw_df = reader.csv(path, StructType(string_fields), recursiveFileLookup=True)

    file_path = F.col("_metadata.file_path")
    split_start = F.col("_metadata.file_block_start")
    raw_text = F.col("_text")
    unquoted_text = F.regexp_replace("_text", _QUOTED_FIELD_PATTERN, "")
    n_fields = F.coalesce(F.size(F.split(unquoted_text, ",")), F.lit(len(header) + 1))
    # With CRLF line endings, an unquoted last field keeps the trailing CR. The last field's
    # position is only needed in the rare case that a quoted field also ends in CR.
    last_unquoted_pos = F.when(raw_text.endswith('"'), 0).otherwise(n_fields)
    fields_df = raw_df.filter(
        F.col("_surplus").isNotNull() | (F.trim(raw_text) != "")
    ).select(
        "*",
        F.when(raw_text.contains('\r"'), last_unquoted_pos).alias("_ends_line"),
        file_path.alias("_file"),
        split_start.alias("_split"),
        _row_index_within(file_path, split_start).alias("_place"),
    )
    is_header = (F.col("_split") == 0) & (F.col("_place") == 0)
    header_matches = F.lower(F.replace(raw_text, F.lit('"'))) == F.lower(
        F.lit(",".join(header).replace('"', ""))
    )
    header_error = F.raise_error(
        F.concat(F.lit(f"the header is not {header} in "), "_file")
    )
    return fields_df.filter(
        F.when(~is_header, True).when(header_matches, False).otherwise(header_error)
    ).select(
        *(
            _strip_line_ending(name, pos).alias(name)
            for pos, name in enumerate(header, 1)
        ),
        n_fields.alias("_n_fields"),
        *ORDER_COLUMNS,
    )


def apply_schema(fields_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse the output of `read_fields` to `schema`. Raise `SchemaError` if a column is missing."""
    require_columns(fields_df.drop(*ORDER_COLUMNS).columns, schema.names)
    typed_cols = (
        parse(named(field.name), field.dataType).alias(field.name) for field in schema
    )
    return fields_df.select(*typed_cols, *ORDER_COLUMNS)


def infer_schema(fields_df: DataFrame) -> InferenceResult:
    """Infer each column as the first of bigint, double, boolean or string to parse all values."""
    col_names = fields_df.drop(*ORDER_COLUMNS).columns
    candidate_types = (*_INFERRED_TYPES, StringType())
    parse_count_exprs = (
        F.array(
            *(F.count(parse(named(name), data_type)) for data_type in candidate_types)
        )
        for name in col_names
    )
    n_rows, *parse_counts = fields_df.agg(F.count("*"), *parse_count_exprs).first()
    non_null_counts = [counts[-1] for counts in parse_counts]
    types = [candidate_types[counts.index(counts[-1])] for counts in parse_counts]
    return InferenceResult(
        StructType(list(map(StructField, col_names, types))), n_rows, non_null_counts
    )


def number_records(df: DataFrame, whole_files: bool = False) -> DataFrame:
    """Add `record_no`, the 1-based row number within each file. Requires a `with_order` scan.

    Set `whole_files` for `multiline` scans, where files are not split and `_place` is already the
    row number. Otherwise, a per-split offset is added. The input is then staged first, because a
    second scan could produce different split boundaries.
    """
    if whole_files:
        return df.withColumn("record_no", F.col("_place"))
    staged_df = stage(df, "csv-records")
    split_stats_df = staged_df.groupBy("_file", "_split").agg(
        F.count("*").alias("_records"), F.min("_place").alias("_first_place")
    )
    cumulative_count = F.sum("_records").over(
        Window.partitionBy("_file").orderBy("_split")
    )
    offset = cumulative_count - F.col("_records") - F.col("_first_place") + 1
    offsets_df = materialize(
        split_stats_df.select("_file", "_split", offset.alias("_offset"))
    )
    joined_df = lookup_join(staged_df, offsets_df, ["_file", "_split"], "inner")
    return joined_df.withColumn("record_no", F.col("_place") + F.col("_offset")).drop(
        "_offset"
    )


def _strip_line_ending(col_name: str, position: int) -> Column:
    field = named(col_name)
    ends_line = field.endswith("\r") & (
        F.coalesce("_ends_line", F.lit(position)) == position
    )
    stripped = F.when(field != "\r", F.rtrim(field, F.lit("\r")))
    return F.when(ends_line, stripped).otherwise(field)


def _row_index_within(*keys: Column) -> Column:
    """Return a 0-based index within each run of rows with equal `keys`, in scan order."""

    # A window function would require a shuffle. The UDF is nested so that it is pickled by value.
    @F.arrow_udf("bigint")
    def compute_row_indices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        last_hash, next_index = None, 0
        for batch in batches:
            key_hashes = batch.to_numpy()
            positions = np.arange(len(batch))
            run_starts = np.where(
                key_hashes != np.roll(key_hashes, 1), positions, -next_index
            )
            run_starts[0] = -next_index if key_hashes[0] == last_hash else 0
            row_indices = positions - np.maximum.accumulate(run_starts)
            last_hash = key_hashes[-1]
            next_index = row_indices[-1] + 1
            yield pa.array(row_indices)

    return compute_row_indices.asNondeterministic()(F.xxhash64(*keys))
