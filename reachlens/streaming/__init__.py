"""Structured Streaming versions of the contact metrics."""
