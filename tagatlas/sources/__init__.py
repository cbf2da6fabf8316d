"""Readers for Parquet tables and raw text: corpora, photo dumps, count files and bounding boxes."""
