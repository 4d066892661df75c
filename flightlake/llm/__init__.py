"""Operators that prepare text for language-model training.

Each module is one operator over a table of documents, pages or messages and
holds both the general operator and a ready-made query of
``(spark, data_dir)``. Nothing outside this package depends on it.
"""
