"""Structured Streaming jobs: review upserts, daily review counts, late-delivery alerts."""
