"""Batch jobs that read input data, write tables and are safe to rerun."""
