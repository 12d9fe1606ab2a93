"""Incremental jobs: Structured Streaming readers that keep alert and spend tables current."""
