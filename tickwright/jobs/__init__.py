"""Idempotent batch jobs that update stored data; safe to rerun after success or failure."""
