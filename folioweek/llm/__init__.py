"""Preparation of text corpora for language-model training: counting, cleaning, packing, storing."""
