"""Retail analytics on Spark: raw marketplace and ERP feeds to a star schema,
reporting summaries, semantic-model measures, dashboard queries and data
quality checks, all expressed as DataFrame plans."""

__version__ = "0.1.0"
