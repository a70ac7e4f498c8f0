"""Continuous quality checks on a feed that arrives as a stream of files.

Every job here is a Structured Streaming query with a checkpoint: after a stop it
resumes from the checkpoint without losing or repeating input rows. Its output goes
to an exactly-once sink (the file sink, or ``foreachBatch`` writing one folder per
epoch, replaced if the epoch is replayed), and a reader function turns that output
into the job's current result with an ordinary batch query.
"""

from qualitas.streaming.jobs import (
    read_daily_verdicts,
    read_duplicate_keys,
    read_missing_hours,
    read_reconciliation,
    read_row_checks,
    start_daily_verdicts,
    start_duplicate_key_counts,
    start_hour_presence,
    start_reconciliation_rows,
    start_row_checks,
    trade_stream,
)

__all__ = [
    "read_daily_verdicts",
    "read_duplicate_keys",
    "read_missing_hours",
    "read_reconciliation",
    "read_row_checks",
    "start_daily_verdicts",
    "start_duplicate_key_counts",
    "start_hour_presence",
    "start_reconciliation_rows",
    "start_row_checks",
    "trade_stream",
]
