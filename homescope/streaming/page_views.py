"""Structured Streaming over browsing events.

* ``ingest_page_views``: append events to a table, dropping repeated
  deliveries of an ``event_id``. Each micro-batch keeps the earliest delivery
  per id, unless the table has one that is no later; the batch is written to
  a folder named by its batch id, so a replayed batch overwrites itself and a
  restart from the checkpoint neither loses nor repeats events. Where an
  earlier delivery arrives after a later one, readers take the earlier.
* ``hourly_views``: views per listing and event-time hour, read as a stream
  from the ingested events table (so every event appears once, as its
  earliest delivery). Events arriving more than ``lateness`` after their hour
  ends are dropped; each hour is emitted once the watermark passes it
  (append mode), and the checkpoint holds the state across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from homescope.functions import text
from homescope.sources.tables import PAGE_VIEWS, read_if_present

EVENT_COLUMNS = [f.name for f in PAGE_VIEWS.fields]
_DELIVERY_ORDER = ["ingested_at", *[c for c in EVENT_COLUMNS if c not in ("event_id", "ingested_at")]]


def read_event_stream(spark: SparkSession, path: str) -> DataFrame:
    """A stream over Parquet event files (a folder, a glob or a single file).

    All files that are there form one batch: each batch is compared with the
    whole table, and files may cover the same hours, which a watermark taken
    after some of them would close too early.
    """
    reader = spark.readStream.schema(PAGE_VIEWS)
    if path.endswith("/batch=*"):
        return reader.option("basePath", path[: -len("/batch=*")]).parquet(path)
    if path.endswith(".parquet"):
        parent = path.rsplit("/", 1)[0]
        # A single file is read through a one-file glob under its folder.
        return reader.option("basePath", parent).parquet(path[:-1] + "[" + path[-1] + "]")
    return reader.parquet(path)


def earliest_delivery(batch: DataFrame) -> DataFrame:
    """One row per event_id: the earliest ``ingested_at`` (ties: smallest other columns)."""
    first = F.min(F.struct(*_DELIVERY_ORDER))
    return batch.groupBy("event_id").agg(first.alias("r")).select(
        "event_id", *[F.col("r")[c].alias(c) for c in EVENT_COLUMNS if c != "event_id"])


def _normalise(df: DataFrame) -> DataFrame:
    return df.withColumn("event_type", text.event_type(F.col("event_type"))).select(*EVENT_COLUMNS)


def ingest_page_views(spark: SparkSession, source: str, table: str, checkpoint: str) -> None:
    """Run the ingestion stream until the available input is processed."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        fresh = earliest_delivery(_normalise(batch))
        existing = read_if_present(lambda: spark.read.schema(PAGE_VIEWS).parquet(f"{table}/batch=*"))
        if existing is not None:
            # Ids committed by earlier batches only; a replay of this batch is overwritten.
            prior = existing.where(~F.input_file_name().contains(f"/batch={batch_id}/"))
            order = lambda df: F.struct(*[df[c] for c in _DELIVERY_ORDER])
            fresh = fresh.join(prior, (fresh["event_id"] == prior["event_id"]) & (order(prior) <= order(fresh)), "left_anti")
        fresh.write.mode("overwrite").parquet(f"{table}/batch={batch_id}")

    query = (read_event_stream(spark, source).writeStream.foreachBatch(write_batch)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def read_events_table(spark: SparkSession, table: str) -> DataFrame:
    """The ingested events, one row per event_id (earliest delivery)."""
    return earliest_delivery(spark.read.schema(PAGE_VIEWS).parquet(f"{table}/batch=*"))


def countable_views(events: DataFrame, lateness_hours: int) -> DataFrame:
    """'view' events with their hour, minus those arriving too long after the hour ends."""
    hour = F.date_trunc("hour", F.col("ts"))
    limit = hour + F.expr(f"INTERVAL {lateness_hours + 1} HOURS")
    return (events.where(text.event_type(F.col("event_type")) == "view")
                  .withColumn("hour_start", hour)
                  .where(F.col("ingested_at") <= limit))


def start_with_state(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a stream that keeps state, in at most as many partitions as the cluster has cores.

    Every partition of every stateful step writes files in every batch, also in
    one without rows. A stream takes its settings when it starts, so the
    session's own are put back at once; a restart keeps the number of its checkpoint.
    """
    name = "spark.sql.shuffle.partitions"
    configured = spark.conf.get(name)
    spark.conf.set(name, str(min(int(configured), spark.sparkContext.defaultParallelism)))
    try:
        return writer.start()
    finally:
        spark.conf.set(name, configured)


def hourly_views(spark: SparkSession, source: str, sink: str, checkpoint: str,
                 lateness_hours: int = 2) -> float | None:
    """Run the hourly count stream; returns the final watermark (epoch seconds) or None.

    The watermark trails the latest event time by the lateness limit plus one
    hour, so no event kept by the lateness rule is ever too late for Spark's
    state; an hour is emitted once every event that may still count has arrived.
    """
    delay = f"{lateness_hours + 1} hours"
    # Watermarks need a time-zone aware timestamp; with the session in UTC the
    # wall-clock hour is unchanged by the cast and cast back.
    events = read_event_stream(spark, source).withColumn("event_time", F.col("ts").cast("timestamp"))
    events = events.withWatermark("event_time", delay)
    # A view whose earlier delivery came after a later one lies in the table twice.
    views = countable_views(events, lateness_hours).dropDuplicates(["event_id", "event_time"])
    counts = (views.groupBy(F.window("event_time", "1 hour").alias("w"), "listing_id")
              .agg(F.count(F.lit(1)).alias("views"))
              .select("listing_id", F.col("w.start").cast("timestamp_ntz").alias("hour_start"), "views"))
    query = start_with_state(spark, counts.writeStream.outputMode("append").format("parquet").option("path", sink)
                             .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    query.awaitTermination()
    progress = query.lastProgress or {}
    mark = (progress.get("eventTime") or {}).get("watermark")
    if not mark:
        return None
    return spark.createDataFrame([(mark,)], "m string").select(
        F.unix_timestamp(F.to_timestamp("m", "yyyy-MM-dd'T'HH:mm:ss.SSSX")).cast("double")).first()[0]
