"""Readers for the raw tables and feeds, and the sinks jobs write to."""
