"""Text corpus preparation for language model training: extraction, filtering, tokenisation and output.

This subpackage uses the library's shared helpers. Nothing else in the library depends on it.
"""
