"""Exact Jaccard similarity self-join over word shingles, with results grouped into connected components.

Candidate filtering follows Deng, Li, Wen and Feng, "An Efficient Partition Based Method for Exact Set
Similarity Joins". ``partition`` generates the signatures, ``postings`` matches them, ``candidates`` selects
which to probe, ``verify`` checks candidates against the actual words, and ``groups`` is the entry point.
"""
