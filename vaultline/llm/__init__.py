"""Preparing text corpora for language-model training: filters, de-duplication, redaction, tokens.

Each module holds one operator with a general interface and one function of ``(spark, folder)`` that
applies it to a folder of tables. Operators return the input row as one struct column (``row``) beside
their own columns, so a table may bring columns of any name.
"""
