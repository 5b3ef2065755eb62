"""Small SQL helpers shared by tests."""

from tableload.plans.trip_reports_sql import _present


def present_sql(column: str) -> str:
    """DuckDB condition: the field holds a value (not null, not a missing-value token)."""
    return _present(column)
