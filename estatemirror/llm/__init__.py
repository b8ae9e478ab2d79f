"""Text preprocessing for language model training: filtering, deduplication, scoring and tokenization.

Nothing else in the library depends on this subpackage.
"""
