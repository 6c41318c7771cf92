"""Spark runtime utilities for all jobs: limits, shared scratch storage and concurrency."""
