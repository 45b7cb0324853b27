"""Preparation of text corpora for training: filters, deduplication, mixing, tokens and search."""
