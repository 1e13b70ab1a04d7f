"""Batch jobs that apply operators to stored tables. All are safe to rerun after an interruption."""
