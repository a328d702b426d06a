"""Readers for the inputs jobs start from: Parquet tables, delimited text and labelled lines."""
