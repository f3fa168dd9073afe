"""Preparing text corpora for language-model training: archives, cleaning, search and packing."""
