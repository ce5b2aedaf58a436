"""Operators that prepare text corpora: deduplication, decontamination,
scans, scoring and tokenization. Nothing outside this package imports it."""
