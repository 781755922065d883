"""Batch jobs that chain sources and operators."""
