"""Operators that prepare a text corpus for training a language model.

All operators handle edge cases the same way. Documents are keyed by ``doc_id``: rows with a null ID are ignored, and
duplicate IDs resolve to the row whose text sorts last. Null text is treated as an empty string. Operators read only
the columns they name, so extra columns cannot cause name collisions, and empty input produces empty output.
"""
