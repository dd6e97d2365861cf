"""Structured Streaming jobs over logs that arrive as appended Parquet files.

Progress lives in a checkpoint folder, so a stopped job resumes where it
stopped: the file source never hands out a committed file again, and every
sink write is keyed by the micro-batch id (a re-run batch overwrites its own
output), which makes results exactly-once across restarts.
"""
