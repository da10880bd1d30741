"""Continuous ingestion of payment drop files.

Each micro-batch (one landed file by default) is parsed with the batch parser
and written by ``foreachBatch`` to two tables: good rows to the raw table and
bad lines to the quarantine.  Each batch writes its own ``batch=<id>`` folder
in overwrite mode, so a batch replayed after a failure replaces its own output
instead of appending twice; the checkpoint records which files are done.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paysift import schemas
from paysift.sources.feed import GOOD_COLUMNS, QUARANTINE_COLUMNS, number_lines, parse_feed_lines


def feed_line_stream(spark: SparkSession, source_dir: str, source_format: str = "lines",
                     max_files_per_trigger: int = 1) -> DataFrame:
    """Lines landing in `source_dir`: Parquet tables of (file_name, line_no, line), or
    raw CSV text files (``source_format='csv'``) as text rows that each micro-batch
    numbers (a micro-batch always holds whole files)."""
    if source_format == "csv":
        return (spark.readStream.option("maxFilesPerTrigger", max_files_per_trigger).text(source_dir)
                .select(F.col("_metadata.file_path").alias("file_name"),
                        F.col("_metadata.file_block_start").alias("_blk"), "value"))
    return (spark.readStream.schema(schemas.FEED_LINES)
            .option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_dir))


def start_feed_stream(spark: SparkSession, source_dir: str, raw_dir: str, quarantine_dir: str,
                      checkpoint_dir: str, *, source_format: str = "lines",
                      available_now: bool = True) -> StreamingQuery:
    """Start (or resume) the ingestion stream."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        lines = number_lines(batch) if source_format == "csv" else batch
        good, bad = parse_feed_lines(lines)
        good.write.mode("overwrite").parquet(f"{raw_dir}/batch={batch_id}")
        bad.write.mode("overwrite").parquet(f"{quarantine_dir}/batch={batch_id}")

    w = (feed_line_stream(spark, source_dir, source_format).writeStream
         .foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def read_ingested(spark: SparkSession, raw_dir: str, quarantine_dir: str) -> tuple[DataFrame, DataFrame]:
    """The stored good rows and quarantined lines, without the batch folder column."""
    good = spark.read.parquet(raw_dir).select(*GOOD_COLUMNS)
    bad = spark.read.parquet(quarantine_dir).select(*QUARANTINE_COLUMNS)
    return good, bad
