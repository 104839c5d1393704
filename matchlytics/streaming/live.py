"""Live views of deliveries as they arrive, with Structured Streaming.

Deliveries land as Parquet files in a folder; the stream picks up new files
in arrival order.  By default no watermark is set: late deliveries of
earlier matches must still count, so state is kept for every key (use the
RocksDB state store provider, see :mod:`matchlytics.session`, to keep it on
local disk rather than the JVM heap).  Where deliveries may be dropped once
their match is old enough, ``late_after`` sets an event-time watermark on the
match date and bounds the state.

Two sinks:

* Aggregates run in *update* mode and each micro-batch's changed rows are
  written by ``foreachBatch`` to ``<sink>/epoch=<n>``.  A retried batch
  rewrites its own folder, so the sink is idempotent; the current value of a
  key is its row from the latest epoch (:func:`latest_by_key`), a
  partial-aggregate read that scales with the number of keys.
* De-duplicated deliveries are appended to a Parquet file sink, whose commit
  log makes every micro-batch's output visible exactly once.

Progress lives in the checkpoint folder, so a stopped query restarted on the
same checkpoint neither loses nor double counts rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from matchlytics.functions.columns import legal_delivery, total_runs_with_extras
from matchlytics.plans.publish import has_data_files
from matchlytics.schemas import BALL_BY_BALL, DELIVERY_GRAIN

EPOCH = "epoch"


def read_deliveries_stream(
    spark: SparkSession,
    folder: str,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Deliveries arriving as Parquet files in ``folder`` (names matching ``file_glob``)."""
    reader = spark.readStream.schema(BALL_BY_BALL).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def read_table_stream(spark: SparkSession, base: str) -> DataFrame:
    """The delivery table under ``base`` as a stream, whether it is one file or a folder of part files."""
    # A pattern lists a folder's files and also accepts a single file, which a plain path does not.
    return spark.readStream.schema(BALL_BY_BALL).parquet(f"{base.rstrip('/')}/ball_by_ball.parque[t]")


# ------------------------------------------------------------- transformations


EVENT_TIME = "_match_time"


def _with_event_time(deliveries: DataFrame, late_after: str) -> DataFrame:
    """Deliveries with their match date as event time and a watermark ``late_after`` behind it."""
    return deliveries.withColumn(EVENT_TIME, F.col("match_date").cast("timestamp")).withWatermark(
        EVENT_TIME, late_after
    )


def innings_scoreboard(deliveries: DataFrame, late_after: str | None = None) -> DataFrame:
    """Runs (with extras), wickets and legal balls per match innings; copies count once.

    By default no delivery is ever too late, so state is kept for every
    delivery and innings.  ``late_after`` (for example ``"30 days"``) bounds
    the state instead: a watermark trails the latest match date by that much,
    deliveries of matches older than it are dropped, and their state is
    released.
    """
    if late_after is None:
        distinct = deliveries.dropDuplicates(DELIVERY_GRAIN)
        return distinct.groupBy("match_id", "innings_no").agg(
            F.sum(total_runs_with_extras()).alias("runs"),
            F.count("player_out").alias("wickets"),
            F.count_if(legal_delivery()).alias("legal_balls"),
        )
    timed = _with_event_time(deliveries, late_after).dropDuplicatesWithinWatermark(DELIVERY_GRAIN)
    return (
        timed.groupBy("match_id", "innings_no", EVENT_TIME)
        .agg(
            F.sum(total_runs_with_extras()).alias("runs"),
            F.count("player_out").alias("wickets"),
            F.count_if(legal_delivery()).alias("legal_balls"),
        )
        .drop(EVENT_TIME)
    )


def dismissal_counts(deliveries: DataFrame) -> DataFrame:
    """Legal deliveries per non-NULL dismissal text; repeated rows count each time."""
    return (
        deliveries.where(legal_delivery() & F.col("out_type").isNotNull())
        .groupBy("out_type")
        .agg(F.count(F.lit(1)).alias("frequency"))
    )


def distinct_deliveries_stream(deliveries: DataFrame, late_after: str | None = None) -> DataFrame:
    """Each delivery grain key once, whenever and however often it arrives.

    ``late_after`` bounds the state as in :func:`innings_scoreboard`: keys are
    remembered only until the watermark passes their match date, and copies
    arriving later than that are not recognised.
    """
    if late_after is None:
        return deliveries.dropDuplicates(DELIVERY_GRAIN)
    timed = _with_event_time(deliveries, late_after).dropDuplicatesWithinWatermark(DELIVERY_GRAIN)
    return timed.drop(EVENT_TIME)


# ----------------------------------------------------------------------- sinks


def start_changelog(
    aggregate: DataFrame,
    sink: str,
    checkpoint: str,
    available_now: bool = True,
    query_name: str | None = None,
) -> StreamingQuery:
    """Run ``aggregate`` in update mode, writing each batch's changed rows to ``<sink>/epoch=<n>``."""

    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/{EPOCH}={epoch_id}")

    writer = (
        aggregate.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch)
    )
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def latest_by_key(
    spark: SparkSession, sink: str, keys: Sequence[str], schema: StructType | None = None
) -> DataFrame:
    """Current value per key of a changelog sink: the key's row from its latest epoch.

    When no batch has written yet, the result is empty with ``schema`` (the
    aggregate's own schema).
    """
    if schema is not None and not has_data_files(spark, sink):
        return spark.createDataFrame([], schema)
    log = spark.read.parquet(sink)
    values = [c for c in log.columns if c not in (*keys, EPOCH)]
    latest = log.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col(EPOCH)).alias("_v")
    )
    return latest.select(*keys, *(F.col(f"_v.{c}").alias(c) for c in values))


def start_append(
    stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append ``stream`` to the Parquet file sink at ``sink`` (exactly once per batch)."""
    writer = (
        stream.writeStream.outputMode("append")
        .format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def run_until_caught_up(query: StreamingQuery) -> None:
    """Block until an available-now query has consumed everything that had arrived."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# DuckDB statements of the final sink contents after the whole table has arrived.
LIVE_INNINGS_SCOREBOARD_SQL = """
WITH d AS (
  SELECT DISTINCT ON (match_id, innings_no, over_id, ball_id) * FROM ball_by_ball
)
SELECT match_id, innings_no,
       CAST(sum(coalesce(runs_scored, 0) + coalesce(extra_runs, 0)) AS BIGINT) AS runs,
       count(player_out) AS wickets,
       count(*) FILTER (WHERE wides = 0 AND noballs = 0) AS legal_balls
FROM d GROUP BY match_id, innings_no
"""

LIVE_DISMISSAL_COUNTS_SQL = """
SELECT out_type, count(*) AS frequency
FROM ball_by_ball
WHERE wides = 0 AND noballs = 0 AND out_type IS NOT NULL
GROUP BY out_type
"""

LIVE_DELIVERY_DEDUP_SQL = """
SELECT DISTINCT ON (match_id, innings_no, over_id, ball_id) * FROM ball_by_ball
"""
