"""Preparing language-model training data with Spark.

Each module holds one operator over DataFrames of texts, pages or vectors:
scoring toxicity, filtering by quality rules, removing repeated lines, dealing
records to shards, archiving pages, filtering URLs, packing token sequences,
joining near-duplicate texts, mixing sources, searching vectors and texts, telling
languages apart and whitening embeddings.
``jobs`` applies them to stored tables.
"""
