"""Operators for preparing language-model training data at corpus scale.

Each module holds one operator with a general interface; ``jobs`` applies the
operators to stored tables.  Nothing outside this subpackage imports it.
"""
