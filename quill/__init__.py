"""quill: Spark-native preparation, scoring and evaluation of labelled text.

The package turns a raw corpus of texts labelled human-written (0) or
machine-written (1) into clean, deduplicated, sampled and split tables,
builds TF-IDF, word-sequence and subword features, scores saved linear
models, and evaluates classifier runs from their saved predictions.
Every operator is a function from DataFrames to DataFrames; the jobs in
``quill.plans`` bind them to a folder of Parquet tables.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
