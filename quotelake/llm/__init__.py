"""Preparing text for language-model training: filtering, deduplication, scoring and packing.

Each module holds one operation over DataFrames of documents or web pages. Its main
function takes and returns DataFrames; the function that takes (spark, tables_folder)
applies it with its production parameters to a whole stored table.
"""
