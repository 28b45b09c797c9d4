"""Preparing text, pages and vectors for training language models.

One module per operator.  Each holds DataFrame functions of general use and a
job of (spark, tables_dir) that applies them to a whole table.
"""
