"""Corpus preparation for language models: language, duplicates, quality, benchmark overlap, token files, packing."""
