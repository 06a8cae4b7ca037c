"""Preparation of text corpora for language-model training.

Every module takes and returns DataFrames and works on whole texts of all rows. Columns
whose names start with ``_bv_`` are internal; an input column with the name of a result
column is replaced by the result.
"""
