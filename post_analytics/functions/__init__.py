"""Column expressions and small column-adding transformations.

All are built-in Spark expressions, so they stay in whole-stage code
generation and run unchanged on batch and streaming input.
"""
