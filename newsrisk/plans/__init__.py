"""Resumable multi-stage jobs that persist their results."""
