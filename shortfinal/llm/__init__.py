"""Text corpus preparation for language model training.

Unless documented otherwise, operators take a DataFrame of documents with ``doc_id`` and ``text``
columns. They share these conventions:

- Null text is treated as an empty string, and input text is never truncated.
- Each row is a document, so duplicate rows and duplicate or null ids each get their own result.
- Empty input produces empty output.
- Extra columns pass through, unless a result column of the same name replaces them.

Nothing else in the library imports this package.
"""
