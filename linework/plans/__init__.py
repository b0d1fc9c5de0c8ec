"""The analyses, one function per query.

Functions named after a query take ``(spark, data_dir)``, read the raw tables
they need from that folder and return the result DataFrame without running
it. The DataFrame-level logic beside them takes and returns DataFrames, so it
can be composed and tested on rows built in memory.
"""
