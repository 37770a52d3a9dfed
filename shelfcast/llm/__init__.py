"""Operators that prepare text collections for training language models.

Near-duplicate removal, quality rules, license scans, repeated-line removal,
chat formatting, token counts, data selection by language-model loss,
subword encoding, document fingerprints and sequence packing.  Each module
holds one operator over DataFrames; ``jobs`` applies them to input tables.
"""
