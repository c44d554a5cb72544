"""Composite loads, the end-to-end run, maintenance reports and the named jobs."""
