"""Relational operators of the review jobs; each takes and returns DataFrames."""
