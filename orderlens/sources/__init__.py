"""Readers that turn stored tables and landed files into DataFrames."""
