"""Preparation of text corpora for language-model training.

Each module holds one operator as functions from DataFrames to DataFrames:
scoring, language identification, token counts, packing, fingerprints,
personal data, chat formatting, line and document deduplication, and removal
of benchmark text. ``queries`` applies them to the tables of a folder.
"""
