"""Structured Streaming jobs that keep keyed totals current as input arrives."""
