"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general DataFrame interface; ``jobs``
applies them to the named tables.  Nothing outside this subpackage imports it.
"""
