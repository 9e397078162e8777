"""Operators that prepare a text corpus for training a language model.

Each takes a DataFrame of documents with an integer `doc_id` and a string `text`. Unless documented
otherwise:

- Every input row is returned once, with the operator's output columns added. Input columns with
  the same name as an output column are replaced; all others pass through, regardless of name.
- Null text is treated as empty, invalid UTF-8 is read as U+FFFD, and text is never truncated.
- A null `doc_id` is preserved and sorts last where order matters.
- Empty input produces an empty result with the usual schema.

Nothing else in the library depends on this package.
"""
