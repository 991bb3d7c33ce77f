"""Preparation of text corpora for training: scoring, deduplication, masking, mixing, tokenizing, archives and vector search."""
