"""Prepare a text corpus for language model training: filter, deduplicate, mix and encode.

The operators take and return DataFrames. `queries` applies each of them to a folder of tables.
"""
