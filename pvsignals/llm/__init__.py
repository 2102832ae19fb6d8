"""Preparing text corpora for training language models: filtering, deduplication, scoring,
mixing, tokenizing, chat formatting and secret scanning over tables of documents.

Each module holds one operator that takes and returns DataFrames.  ``jobs`` applies the
operators with production settings to a folder of tables.
"""
