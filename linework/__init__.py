"""Batch and streaming jobs over record-oriented text data, written for Spark.

The library reads raw delivered tables (on-time flight records, fixed-width
weather observations, a mixed station feed, a traffic log, payroll records,
text and number files) and runs each analysis as a Spark DataFrame plan.
"""

__version__ = "0.1.0"
