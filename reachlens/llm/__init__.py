"""Operators that prepare text for training language models: cleaning, deduplication, filtering and encoding."""
