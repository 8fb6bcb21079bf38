"""Preparing text corpora for training language models: cleaning, deduplication, scanning, counting and packing."""
