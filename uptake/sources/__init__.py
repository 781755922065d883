"""Readers and writers for CSV exports, prediction files, reports and stored tables."""
