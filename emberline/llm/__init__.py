"""Operators that turn a text corpus into training data for language models.

Operators take and return DataFrames. Documents have ``doc_id`` and ``text`` columns. Null text is
treated as empty, text is never truncated, and empty input produces empty output. Added columns
replace input columns of the same name, as with ``withColumn``; no other column names are
reserved.
"""
