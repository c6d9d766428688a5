"""Export tables as folders of UTF-8 CSV files with headers that other tools can read losslessly."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.functions.columns import nan_to_null, named
from tillroll.session import shuffle_partitions
from tillroll.sources.filesystem import StoragePath

LF, CRLF = "\n", "\r\n"

# Part file numbers are padded to five digits, so names sort correctly only up to this limit.
_MAX_ORDERED_FILES = 100_000
# `monotonically_increasing_id` stores the row index within a partition in the lower 33 bits.
_ROW_IDS_PER_PARTITION = 2**33


def csv_sink(
    df: DataFrame, path: str, order_by: Sequence[str] = (), line_sep: str = LF
) -> None:
    """Write `df` as CSV to the folder `path`, overwriting any previous export.

    Fields with commas, quotes or line breaks are quoted, and embedded quotes are doubled. Null, NaN
    and empty strings are written as empty fields. With `order_by`, rows are globally sorted across
    files in file name order. Sort columns whose names start with an underscore are not written.
    """
    if line_sep not in (LF, CRLF):
        raise ValueError(f"line_sep must be LF or CRLF, not {line_sep!r}")
    output_dir = StoragePath(df.sparkSession, path)
    output_dir.require_only("part-")

    if order_by:
        df = _sort_for_export(df, order_by)
    sort_only_cols = {name for name in order_by if name.startswith("_")}
    output_df = df.select(
        *(
            nan_to_null(df, name).alias(name)
            for name in df.columns
            if name not in sort_only_cols
        )
    )
    if line_sep == CRLF:
        _write_with_crlf(output_df, output_dir)
    else:
        output_df.write.mode("overwrite").csv(
            path,
            header=True,
            escape='"',
            emptyValue="",
            lineSep=LF,
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )


def read_export(
    spark: SparkSession, path: str, schema: StructType, line_sep: str = LF
) -> DataFrame:
    """Read a `csv_sink` export. Only empty fields become null; strings like 'NA' are preserved."""
    reader = spark.read.options(
        header=True, escape='"', multiLine=True, mode="FAILFAST"
    )
    return reader.csv(path, schema, lineSep=line_sep)


def _sort_for_export(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    sort_cols = [named(name) for name in order_by]
    if shuffle_partitions(df.sparkSession) <= _MAX_ORDERED_FILES:
        return df.orderBy(*sort_cols)
    return df.repartitionByRange(_MAX_ORDERED_FILES, *sort_cols).sortWithinPartitions(
        *sort_cols
    )


def _write_with_crlf(df: DataFrame, output_dir: StoragePath) -> None:
    """Write preformatted lines as text, as the CSV writer would convert embedded LFs to CRLF."""
    header = F.concat_ws(",", *(_quote_field(F.lit(name)) for name in df.columns))
    record = F.concat_ws(
        ",", *(_quote_field(named(name).cast("string")) for name in df.columns)
    )
    if df.isEmpty():
        lines_df = df.sparkSession.range(1, numPartitions=1).select(header)
    else:
        is_first_in_partition = (
            F.monotonically_increasing_id() % _ROW_IDS_PER_PARTITION == 0
        )
        lines_df = df.select(
            F.concat_ws(CRLF, F.when(is_first_in_partition, header), record)
        )
    lines_df.write.mode("overwrite").option("maxRecordsPerFile", 0).text(
        str(output_dir), lineSep=CRLF
    )
    for name in output_dir.names():
        if name.endswith(".txt"):
            (output_dir / name).rename(output_dir / f"{name.removesuffix('.txt')}.csv")


def _quote_field(field: Column) -> Column:
    quoted = F.concat(F.lit('"'), F.replace(field, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(field.rlike(r'[",\r\n]'), quoted).otherwise(
        F.coalesce(field, F.lit(""))
    )
