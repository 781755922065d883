"""Operators that turn web pages and documents into training data for language models.

- ``wrappers``: main content extraction from web pages using wrapper induction.
- ``minhash``: compact document fingerprints.
- ``language_id``: language identification.
- ``simhash``: near-duplicate document clustering.
- ``substring_dedup``: deduplication of passages that occur in an earlier document.
- ``secret_scan``: detection of passwords, keys and other high-entropy strings.
- ``byte_bpe``: byte-level BPE encoding and decoding.
- ``packing``: packing of tokens into fixed-length sequences.
- ``sharding``: deterministic shard assignment.
- ``neighbours``: nearest neighbour search over embeddings.
- ``queries``: entry points that run each operator on a directory of tables.

The rest of the library does not depend on this package.
"""
