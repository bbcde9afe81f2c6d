"""Preparing text for training language models: duplicates, private data, quality, mixing, packing.

Each module holds one operator that takes a DataFrame of documents, and a job
``(spark, tables_dir) -> DataFrame`` that applies it to the whole ``documents`` table.
"""
