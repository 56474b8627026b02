"""Operators for preparing text corpora: de-duplication, decontamination,
language and quality scores, secret and license scans, source mixing."""
