"""Operators that prepare text corpora for language-model training.

Each module holds one operator over DataFrames of texts, and the query that
applies it to the tables of a corpus folder. Python runs inside tasks on Arrow
batches; Spark partitions, shuffles and joins all work that spans documents.
"""
