"""Structured Streaming jobs that incrementally update cohorts and feature tables as records arrive."""
