"""DuckDB statements of what the jobs return, kept beside the jobs.

Each ``sql/<job>.sql`` file states a job's result over views named after the
tables (``shop_events``, ``event_log``, ``consumer_offsets``).  They are an
independent, single-machine statement of the same semantics, used to test the
Spark jobs on small data; they are not part of any Spark plan.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def names() -> list[str]:
    """Jobs that have a reference statement."""
    return sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))


def reference_sql(name: str) -> str:
    """The reference statement of job ``name``."""
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as f:
        return f.read()


def all_reference_sql() -> dict[str, str]:
    return {name: reference_sql(name) for name in names()}
