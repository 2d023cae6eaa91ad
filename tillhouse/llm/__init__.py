"""Text corpus preprocessing for language model training: filtering, deduplication, scoring and tokenization.

Text operators add one struct column to their input and leave the other columns unchanged. Unless
documented otherwise, null text is treated as empty, text is never truncated, duplicate rows get
identical results, empty input produces empty output, and an existing column with the same name as
the output column is overwritten.
"""
