"""Readers for typed tables and raw release files, and the workspace that jobs write to."""
