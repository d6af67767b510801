"""Preparing text corpora for language-model training.

Each module holds one operator over a table of documents: tokenising,
near-duplicate search, quality and toxicity scores, language identification,
line cleaning, chat roles, mixing, licence notices and fingerprints.
``queries`` applies each of them to a folder of tables.
"""
