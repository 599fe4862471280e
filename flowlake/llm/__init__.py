"""Corpus preparation for language models: cleaning, deduplication, tokenising, scoring and archiving."""
