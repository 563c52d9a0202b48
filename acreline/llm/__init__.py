"""Prepare text corpora for training language models: extraction, filtering, deduplication, audits and mixing.

Nothing else in the library imports this subpackage.
"""
