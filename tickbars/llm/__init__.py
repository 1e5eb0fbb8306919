"""Text preprocessing for language model training: filtering, deduplication and tokenization.

The operators take a DataFrame of documents with a long ``doc_id`` and a string ``text``. They read
only the columns they need, so extra columns never cause name collisions. Nothing else in the
library depends on this package.
"""
