"""Operators for preparing text corpora: extraction, filtering, de-duplication, mixing,
tokenizing, packing and search.

Every operator takes DataFrames and column names; :mod:`tablewise.llm.jobs` applies them to
the tables of a data folder.
"""
