"""Inputs: stored Parquet tables, their streams, and landed text lines with
their positional layouts."""
