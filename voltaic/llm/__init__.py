"""Preparing text corpora for training language models: filtering, deduplicating, mixing, packing."""
