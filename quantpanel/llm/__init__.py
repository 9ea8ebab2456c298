"""Preparation of text corpora for language-model training.

Deduplication (exact, near-duplicate texts and vectors), language, quality and
toxicity scoring, licence scanning, mixing of sources, and tokenisation.  Each
module holds one operator with a general interface over DataFrames, and a
``run_<job>(spark, base_dir)`` function that applies it to a stored table.
"""
