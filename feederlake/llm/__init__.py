"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this package. :mod:`feederlake.llm.jobs` applies each
operator to the tables in a data directory.
"""
