"""Operators that prepare text corpora for language-model training.

Every operator takes DataFrames and returns DataFrames. Intermediate tables
that several steps read are written below ``spark.checkpoint.dir``.
"""
