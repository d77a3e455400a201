"""Lazy DataFrame-to-DataFrame operators over trips, marts and reports."""
