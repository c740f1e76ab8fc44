"""Preparing text for language-model training: quality, safety, duplicates and packing.

Every operator takes DataFrames with a ``text`` column (and a ``doc_id``) and
returns a DataFrame; ``jobs`` applies each to the tables of an extract folder.
"""
