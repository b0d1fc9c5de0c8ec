"""Reusable Spark operators: ranking, run numbering, graphs, hierarchies, sketches."""
