"""Prepares text for training language models: filtering, deduplication, decontamination, tokenization and packing.

Nothing else in the library depends on this package. See ``documents`` for how its operators handle edge cases.
"""
