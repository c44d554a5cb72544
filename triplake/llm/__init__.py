"""Jobs that turn raw documents into training data for language models.

Each module holds one operator with an interface of its own; ``jobs`` applies them to the
tables ``documents``, ``pages`` and ``labels`` and returns per-row digests of the results.
"""
