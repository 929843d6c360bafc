"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator and the query that applies it to the stored
tables; ``common`` has what they share.
"""
