"""Readers and writers: raw tables, CSV exports, cached results, model tables."""
