"""Incremental processing of arriving report files with Structured Streaming."""
