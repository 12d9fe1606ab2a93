"""Whole jobs: the alert feed and the reports built on it."""
