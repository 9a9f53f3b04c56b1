"""Preparing text corpora for language-model training.

Each module holds one operator as functions on DataFrames; ``queries`` applies
them to the ``documents`` table of a data folder, and ``corpus_pipeline.py`` at
the top of the repository chains five of them.
"""
