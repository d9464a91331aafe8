"""Incremental ingestion of rating feed files into a Parquet table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from cinestat import schemas
from cinestat.sources.feed import FEEDS, classify_lines, feed_lines_of


def start_rating_file_ingest(spark: SparkSession, landing_dir: str, table_dir: str,
                             quarantine_dir: str, checkpoint: str,
                             max_files_per_trigger: int | None = None,
                             available_now: bool = True) -> StreamingQuery:
    """Ingest feed line files as they arrive in ``landing_dir``.

    Each arriving file holds feed lines (line_id, file_name, line_no, line).
    Lines of rating files are classed once per batch; well-formed rows are
    written to ``table_dir/batch=<id>`` and malformed ones with their reason
    to ``quarantine_dir/batch=<id>``. The file source records which files
    each batch took and a replayed batch overwrites its own folders, so
    after any number of stops and restarts every line is in the table once.
    """
    spec = FEEDS["ratings"]
    reader = spark.readStream.schema(schemas.FEED_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.parquet(landing_dir)

    def write(batch: DataFrame, batch_id: int) -> None:
        classified = classify_lines(feed_lines_of(batch, spec), spec).persist()
        try:
            (classified.where(F.col("status") == "record")
                       .select("line_id", "file_name", "user_id", "movie_id", "rating", "rated_at")
                       .write.mode("overwrite").parquet(f"{table_dir.rstrip('/')}/batch={batch_id}"))
            (classified.where(F.col("status") == "rejected")
                       .select("line_id", "file_name", "line_no", "line", "reason")
                       .write.mode("overwrite").parquet(f"{quarantine_dir.rstrip('/')}/batch={batch_id}"))
        finally:
            classified.unpersist()

    writer = (lines.writeStream.queryName("rating_file_ingest")
                   .option("checkpointLocation", checkpoint).foreachBatch(write))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


INGESTED_SCHEMA = "line_id bigint, file_name string, user_id bigint, movie_id bigint, rating double, rated_at bigint"


def read_ingested(spark: SparkSession, table_dir: str) -> DataFrame:
    """The ingested rating table (all committed batches)."""
    return spark.read.schema(INGESTED_SCHEMA + ", batch int").parquet(table_dir).drop("batch")
