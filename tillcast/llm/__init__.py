"""Text preprocessing for language-model training: extract, filter, deduplicate, score and pack.

Each operator takes a DataFrame with its documented input columns, usually ``doc_id`` and ``text``.
Extra columns never affect processing: reports drop them and filters pass them through unchanged.
"""
