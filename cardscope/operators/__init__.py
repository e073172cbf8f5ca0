"""Reusable DataFrame operators: joins, aggregates, ranks, checks, statistics."""
