"""Text and embedding preprocessing for language model training: filtering, deduplication, mixing and tokenization.

Nothing else in the library depends on this subpackage. Its README lists the operators and how each of them scales.
"""
