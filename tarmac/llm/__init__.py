"""Preparing text for language-model training: filtering, deduplicating, scoring and packing."""
