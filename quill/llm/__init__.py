"""Operators for preparing text for language-model training.

Sharding, packing, deduplication, extraction, scoring, byte-level BPE and
vector search over tables of documents, pages and embeddings. Each module
holds one operator with a general interface; :mod:`quill.llm.queries` applies
them to the tables of a folder. Python tasks import this package, so a cluster
needs it on its executors (for example with ``--py-files``).
"""
