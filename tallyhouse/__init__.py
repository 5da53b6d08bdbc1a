"""Tallyhouse: a retail lakehouse on PySpark, from raw CSV files to reconciled sales reports."""

__version__ = "0.1.0"
