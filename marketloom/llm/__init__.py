"""Prepare text corpora for language model training.

Operators take and return DataFrames. Annotation operators preserve all input columns, overwriting only those that
share a name with an output column. Invalid UTF-8 bytes are decoded as U+FFFD.
:mod:`marketloom.llm.queries` applies the operators to the tables in a data directory.
"""
