"""Operators that turn a raw text corpus into training data.

All operators follow the same conventions. Documents have an integer `doc_id` and a `text`; null text is treated as
empty. Each row is a separate document, so repeated rows count as duplicates, and ids may be null or non-unique.
Other columns are ignored regardless of name, and operators that return documents pass them through unchanged.
Text is never truncated, and empty input produces an empty result with the usual schema.

Nothing else in the library imports this package.
"""
