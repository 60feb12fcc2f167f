"""Operators that turn a corpus of documents into training data for language models.

Every operator takes a DataFrame with a ``text`` column and, where identity or order matters, a
bigint ``doc_id``. All operators handle the following edge cases the same way; operator-specific
cases are covered in their own docstrings:

- Null text is treated as an empty string, and invalid UTF-8 bytes are replaced with U+FFFD.
- Texts are never truncated, regardless of length.
- A null ``doc_id`` sorts last. Duplicate rows are preserved and get identical results.
- Other columns pass through. An output column overwrites an input column of the same name.
- Empty input produces an empty result with the usual schema.

``jobs`` applies the operators to stored tables. Nothing else in the library imports this package.
"""
