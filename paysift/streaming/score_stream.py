"""Continuous scoring of requests as they land.

``readStream`` over a folder of request files -> ``dropDuplicates(request_id)``
(keyed state in the RocksDB state store, so a redelivery is scored once) ->
validation and scoring (stateless maps, the index broadcast once for the run)
-> an append-only Parquet sink.  The file sink commits through its own log and
the source offsets and dedup state live in the checkpoint, so stopping at any
point and restarting from the checkpoint neither loses nor repeats a request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paysift import schemas
from paysift.operators import scoring
from paysift.operators.similarity import FraudIndex


def request_stream(spark: SparkSession, source_dir: str,
                   max_files_per_trigger: int = 1,
                   redelivery_horizon: str | None = None) -> DataFrame:
    """The streaming DataFrame of distinct requests landing in `source_dir`.

    Without `redelivery_horizon` every request_id is remembered (keyed state in
    the state store).  With one (for example "7 days") a redelivery is only
    recognised within that much arrival time, and older keys leave the state.
    """
    requests = (spark.readStream.schema(schemas.SCORE_REQUESTS)
                .option("maxFilesPerTrigger", max_files_per_trigger)
                .parquet(source_dir))
    if redelivery_horizon:
        # watermarks need a zoned timestamp; arrival times are wall-clock in the session zone
        return (requests.withColumn("_arrived", F.col("received_at").cast("timestamp"))
                .withWatermark("_arrived", redelivery_horizon)
                .dropDuplicatesWithinWatermark(["request_id"]).drop("_arrived"))
    return requests.dropDuplicates(["request_id"])


def start_score_stream(spark: SparkSession, source_dir: str, index: FraudIndex, sink_dir: str,
                       checkpoint_dir: str, *, available_now: bool = True, k: int = 3,
                       processing_time: str = "10 seconds", redelivery_horizon: str | None = None
                       ) -> StreamingQuery:
    """Start (or resume from `checkpoint_dir`) the scoring stream into `sink_dir`."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        scores = scoring.score_requests(scoring.validate_requests(batch, dedup=False), index, k)
        scores.select(*scoring.SCORE_COLUMNS).write.mode("overwrite").parquet(f"{sink_dir}/batch={batch_id}")

    w = (request_stream(spark, source_dir, redelivery_horizon=redelivery_horizon).writeStream
         .foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time)
    return w.start()


def read_scores(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The stored results, without the batch folder column."""
    return spark.read.parquet(sink_dir).select(*scoring.SCORE_COLUMNS)
