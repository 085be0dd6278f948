"""Reusable DataFrame operators: keys, lookups, time intelligence, totals."""
