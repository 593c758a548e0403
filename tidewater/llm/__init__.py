"""Preparation of language-model training data: archives, filters, deduplication, packing.

Nothing else in the library imports this package.
"""
