"""Readers for document stores, Parquet tables, folders and text files."""
