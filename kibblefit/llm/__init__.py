"""Text preprocessing for language model training: filtering, deduplication, mixing, counting and packing.

Document operators take a DataFrame with an integer ``doc_id`` and a ``text`` column. They read no other columns
unless requested, so extra columns may have any name. Nothing else in the library depends on this package.
"""
