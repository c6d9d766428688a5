"""Job that splits one very large CSV file into chunks that Spark can read in parallel.

Spark reads a multiline CSV file in a single task, because a newline may be inside a quoted field.
A newline ends a record only if an even number of quotes precede it. This job counts the quotes in
each input split in parallel and uses the counts to find each split's first record boundary.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.filesystem import StoragePath, require_disjoint_paths
from tillroll.sources.scratch import staged
from tillroll.sources.tables import small_table


def split_csv(spark: SparkSession, source: str, target: str) -> None:
    """Split the CSV file `source` into chunks, each with a header, overwriting `target`.

    Chunks are roughly `spark.sql.files.maxPartitionBytes` in size, and their paths sort in record
    order. The header must be the first line, and any field containing a quote must be quoted.
    """
    require_disjoint_paths(spark, source, target)
    StoragePath(spark, target).require_only("piece=")
    source_path = StoragePath(spark, source)
    if not source_path.is_file():
        raise ValueError(f"{source} is not a single file")

    # Splitting on LF only preserves the CR of a CRLF, so the text is written back unchanged.
    raw_lines = spark.read.text(source_path.as_pattern(), lineSep="\n").select(
        "value",
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("place"),
    )
    with staged(raw_lines, "csv-lines") as lines:
        header = (
            lines.filter(F.col("split") == 0)
            .select(F.min_by("value", "place"))
            .first()[0]
        )
        position, boundary = F.col("place"), F.col("cut")
        chunk_id = F.when(position >= boundary, F.col("split")).otherwise(
            F.col("previous_piece")
        )
        repeated_header = F.when((position == boundary) & (F.col("split") > 0), header)
        # Safe to broadcast: the boundary table has one small row per split.
        (
            lines.join(F.broadcast(_find_record_boundaries(lines)), "split")
            .withColumn("piece", F.format_string("%019d", chunk_id))
            .repartition("piece")
            .sortWithinPartitions("piece", "split", "place")
            .select("piece", F.concat_ws("\n", repeated_header, "value"))
            .write.partitionBy("piece")
            .mode("overwrite")
            .option("partitionOverwriteMode", "static")
            .option("maxRecordsPerFile", 0)
            .text(target, lineSep="\n")
        )


def _find_record_boundaries(lines: DataFrame) -> DataFrame:
    """Return each split's first record boundary and the chunk id for the lines preceding it.

    The boundary is null for a split that lies entirely inside one quoted field.
    """
    quote_count = F.octet_length("value") - F.octet_length(
        F.replace("value", F.lit('"'))
    )
    has_odd_quotes = quote_count % 2 == 1
    split_stats = lines.groupBy("split").agg(
        F.min("place"),
        F.min(F.when(has_odd_quotes, F.col("place") + 1)),
        F.count_if(has_odd_quotes),
    )
    boundaries = []
    previous_chunk_id = None
    in_quotes = False
    for split, first_position, after_first_odd_line, odd_line_count in sorted(
        split_stats.collect()
    ):
        boundary = after_first_odd_line if in_quotes else first_position
        boundaries.append((split, boundary, previous_chunk_id))
        if boundary is not None:
            previous_chunk_id = split
        in_quotes ^= odd_line_count % 2 == 1
    return small_table(
        lines.sparkSession,
        boundaries,
        "split bigint, cut bigint, previous_piece bigint",
    )
