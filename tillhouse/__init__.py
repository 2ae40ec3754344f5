"""Retail ETL and reporting on Apache Spark: build history, stock and reports from ERP extracts and POS lines."""

__version__ = "0.1.0"
