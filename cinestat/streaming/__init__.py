"""Structured Streaming versions of the rating analyses.

Every query reads ratings as a file stream, keeps its running state in
Spark's checkpointed state store and writes its result from
``foreachBatch`` into a folder named after the batch id. A batch that is
replayed after a stop overwrites its own folder with the same rows, so a
restart never counts a row twice, and the latest folder always holds the
result so far. Where the state has one entry per movie or user, batches
report only the keys they changed and the result moves by the difference
(``cinestat.streaming.state``).
"""
from cinestat.streaming.ingest import start_rating_file_ingest
from cinestat.streaming.sessions import start_rating_sessions

__all__ = [
    
    
    
    
    "start_rating_file_ingest",
     "start_rating_sessions",
]
