"""Operators that prepare text corpora for training: filtering, de-duplication, privacy, tokens and packing."""
