"""Text corpus preprocessing for language model training: filtering, deduplication, tokenization and packing.

Operators take DataFrames with a bigint ``doc_id`` and a string ``text``. Nothing else in the library depends on this
package.
"""
