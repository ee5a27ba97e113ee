"""Corpus preparation for language-model training: duplicates, filters, mixing and tokenizers.

Every operator takes DataFrames and returns DataFrames. `queries` applies them to the corpus tables.
"""
