"""Rating sessions over a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.streaming import StreamingQuery


def start_rating_sessions(stream: DataFrame, out_dir: str, checkpoint: str, gap: int = 1800, delay: str = "2 days",
                          available_now: bool = True) -> StreamingQuery:
    """Append each user's sessions (runs of ratings at most ``gap`` seconds
    apart) to ``out_dir`` once they are closed: user_id, session_start,
    session_end, rating_count, movie_count.

    A session closes when event time has moved ``delay`` past its end; it then
    leaves the state store, and ratings arriving later than that are dropped.
    """
    timed = (stream.where(F.col("rated_at").isNotNull()).withColumn("rated_time", F.timestamp_seconds("rated_at"))
                   .withWatermark("rated_time", delay))
    # Session windows that only touch are merged, so a gap of exactly ``gap`` does not split.
    sessions = (timed.groupBy("user_id", F.session_window("rated_time", f"{gap} seconds").alias("session"))
                     .agg(F.min("rated_at").alias("session_start"), F.max("rated_at").alias("session_end"),
                          F.count(F.lit(1)).alias("rating_count"),
                          F.size(F.collect_set("movie_id")).cast("bigint").alias("movie_count")).drop("session"))
    writer = (sessions.writeStream.outputMode("append").format("parquet")
                      .option("checkpointLocation", checkpoint).queryName("rating_sessions"))
    return (writer.trigger(availableNow=True) if available_now else writer).start(out_dir)
