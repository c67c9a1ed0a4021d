"""Structured Streaming jobs: bronze to silver and gold, card extraction,
landing and crawl monitors, and scoring of new listings."""
