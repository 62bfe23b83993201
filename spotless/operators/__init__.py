"""Profiling, sampling, checks, rule discovery and review, fixes and auditing."""
