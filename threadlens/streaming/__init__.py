"""Structured Streaming jobs: incremental silver, streaming counts and de-duplication."""
