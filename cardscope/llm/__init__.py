"""Preparation of text corpora for training language models.

Every module holds one operator with a general interface (DataFrames in,
DataFrames out) and the job that applies it to a folder of stored tables.
"""
