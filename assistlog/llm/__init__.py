"""Operators that prepare large text collections for training language models.

Each module holds one operator over a DataFrame of documents, vectors or pages: near and exact
duplicates, repeated passages, token counts, sharding, mixing, packing, toxicity and web archives.
"""
