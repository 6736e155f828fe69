"""Preparing text corpora for language-model training: cleaning, deduplication, scoring, encoding and packing.

Every operator takes a ``documents`` table (``doc_id``, ``text`` and whatever
else it has) and works on whole texts.  A null text counts as an empty one.
"""
