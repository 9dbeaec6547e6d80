"""Idempotent batch jobs that validate source data and maintain output tables."""
