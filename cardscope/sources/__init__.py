"""Readers and writers: raw reports, the calendar and published tables."""
