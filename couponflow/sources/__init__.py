"""Readers with declared schemas, load jobs with quarantine, and file sinks."""

from couponflow.sources.tables import (
    OFFLINE_SCHEMA,
    ONLINE_SCHEMA,
    POINT_SCHEMA,
    SCORING_SCHEMA,
    SUBMISSION_SCHEMA,
    read_table,
)

__all__ = [
    "OFFLINE_SCHEMA",
    "ONLINE_SCHEMA",
    "POINT_SCHEMA",
    "SCORING_SCHEMA",
    "SUBMISSION_SCHEMA",
    "read_table",
]
