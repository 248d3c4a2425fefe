"""Batch jobs with configurable input and output locations. Every job is safe to rerun."""
