"""Structured Streaming jobs.

Comments can arrive arbitrarily late, so no job uses a watermark. Each takes streaming DataFrames and an
output location and returns a ``DataStreamWriter``; the caller sets the trigger and starts the query.
Checkpoints are stored under the output location, and each table records the last batch it applied,
so a restart neither loses nor duplicates data. Checkpoints and tables must stay in sync: to run a
stream from scratch, use a new output location.
"""
