"""Text preprocessing for language model training: filtering, deduplication, mixing and packing.

Operators take documents as a DataFrame with an integer ``doc_id`` and a string ``text``. A word is a
maximal run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.

Spark handles partitioning and shuffling. Within a task, NumPy processes texts in bounded batches,
so task memory depends on the longest document rather than on the size of the corpus.
"""
