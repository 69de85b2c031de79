"""Duebook: Spark ETL that builds a warehouse and reports from daily premium payment CSV feeds."""

__version__ = "0.1.0"
