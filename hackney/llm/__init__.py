"""Preparation of text corpora for language-model training.

Each module holds one operation on DataFrames: token counts and token
files, secret scans, quality grades, language-model scores, benchmark
decontamination, near-duplicate detection for texts and vectors, mixing
of sources and sharding.  Documents are tables with an id and a text.
"""
