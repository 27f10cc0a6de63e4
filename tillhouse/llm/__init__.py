"""Preparing text for language-model training: fingerprints, deduplication, decontamination,
classification, secret scans, chat formatting, packing and sharding.

Operators take and return DataFrames. Nothing else in the library depends on this package.
"""
