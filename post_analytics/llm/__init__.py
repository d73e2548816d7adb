"""Preparing text corpora for training language models: each module holds one operator.

The operators take and return DataFrames; :mod:`post_analytics.llm.jobs` runs
them over a folder of tables.
"""
