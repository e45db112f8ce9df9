"""Preparation of text corpora for language-model training.

Every operator takes and returns Spark DataFrames. Documents have the columns ``doc_id`` and
``text``; further columns are allowed and never read.
"""
