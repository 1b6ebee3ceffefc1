"""Quarterbook: load, validate and analyse quarterly company filings on Spark."""

__version__ = "0.1.0"
