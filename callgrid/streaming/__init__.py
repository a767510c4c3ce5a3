"""Structured Streaming versions of the call, people and order reports."""
