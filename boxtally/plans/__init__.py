"""Idempotent batch jobs that keep tables up to date. They can be run from any scheduler."""
