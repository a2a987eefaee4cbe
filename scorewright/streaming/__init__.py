"""Incremental scoring of feature files as they arrive (same plan as the batch job)."""

from scorewright.streaming.scoring_stream import scored_stream, start_csv_scoring, start_table_scoring

__all__ = ["scored_stream", "start_csv_scoring", "start_table_scoring"]
