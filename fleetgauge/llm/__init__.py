"""Prepare a text corpus for training a language model: filter, deduplicate, tokenize and pack.

Nothing else in the library depends on this subpackage. `queries` applies each operator to the
tables in a data directory.
"""
