"""Incremental loaders on Structured Streaming.

Each loader reads a folder of arriving Parquet files as a stream and merges
every micro-batch into current tables with ``foreachBatch``. Progress is
kept in the stream's checkpoint, so a stopped loader resumes where it left
off. Every merge is idempotent (a replayed batch changes nothing) and
independent of batch boundaries, because it either takes maxima or
de-duplicates on a key before recomputing what the batch touched.
"""
