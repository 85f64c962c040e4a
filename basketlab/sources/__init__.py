"""Readers and writers for basket text files, Parquet tables and incrementally updated tables."""
