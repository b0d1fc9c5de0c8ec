"""Readers that turn delivered raw tables into DataFrames."""
