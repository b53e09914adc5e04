"""Structured Streaming jobs that incrementally update a database's tables as files arrive.

Rows can arrive months late and must still be counted exactly once, which rules out watermarks. The stored tables
serve as the state instead: each micro-batch is checked against them and recomputes only the affected rows. Every
write is idempotent, so replaying a batch after a crash neither loses nor duplicates rows.

Each ``start_*`` function takes streaming DataFrames and a database, and returns the running query. The
checkpoint is stored in the database directory, so a restarted query resumes where it stopped.
"""
