"""Batch jobs: each reads its input paths, applies operators and publishes its output."""
