"""Operators that turn a raw text corpus into training data for language models.

All operators read documents as ``(doc_id BIGINT, text STRING, ...)`` and follow these conventions:

- Null text is treated as empty, and texts of any length are processed without truncation.
- A word is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
- Extra columns do not affect an operator. Any that share a name with an output column are overwritten.
- Empty input produces empty output.

Each operator documents how it handles a null or duplicate ``doc_id``.
"""
