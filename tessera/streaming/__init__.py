"""Structured Streaming jobs: rating ingest, quarantine, daily counts, model monitoring,
current-rating state and inbox classification."""
