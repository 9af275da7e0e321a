"""Structured Streaming jobs.

Each job takes a streaming DataFrame, a target table and a `checkpoint` directory on shared storage,
and returns a running `StreamJob`. By default a job processes all available data and stops; with a
trigger interval in `every`, such as "30 seconds", it keeps running. When restarted, it resumes from
its checkpoint with exactly-once semantics. It adds to the table's existing data, so it can take over
from a batch job or from an earlier deployment that used a different checkpoint.
"""
