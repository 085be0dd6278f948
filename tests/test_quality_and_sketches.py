"""Declared-rule checks on planted faults, and the sketch-based queries against exact answers."""

import datetime as dt

from pyspark.sql import functions as F

from martlake import catalog


def _rows(schema, rows):
    return [tuple(r.get(f.name) for f in schema.fields) for r in rows]


def test_date_hierarchy_labels(spark, sf001):
    rows = catalog.date_hierarchy(spark, sf001).where(F.col("full_date") == dt.date(2025, 3, 1)).collect()
    assert rows, "campaign and signup calendars cover 2025"
    r = rows[0]
    assert (r["quarter_label"], r["month_name"], r["month_year"], r["month_number"]) == ("Qtr 1", "March", "Mar 2025", 3)
