"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator on DataFrames: quality scoring, near-duplicate
detection, benchmark decontamination, source mixing, sharding, repeated-passage
removal, pseudonyms for personal data, page text extraction, nearest-neighbour
search and chat formatting.
"""
