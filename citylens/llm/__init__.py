"""Preparation of text corpora for language-model training: filters, dedup, mixing, formatting, tokens.

Nothing else in the library depends on this subpackage.
"""
