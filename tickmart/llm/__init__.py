"""Preprocessing of text corpora, such as filings and news, into training data for language models.

``host_rules``    quality rules, evaluated per host with a beta prior
``url_filter``    allowlists and blocklists, matched by hash prefix
``quality``       a Bradley-Terry quality ranker
``language``      language identification
``jaccard``       exact n-gram Jaccard similarity join and near-duplicate removal
``substrings``    substring deduplication with partitioned suffix trees
``winnowing``     document fingerprinting
``spelling``      spelling variants, found by search schemes on bidirectional FM-indexes
``likelihood``    document probabilities under a subword lattice model
``infilling``     the fill-in-the-middle transformation
``mixing``        mixing sources to target weights
``bpe``           byte-level BPE encoding and decoding
``token_files``   token ID files with patched frame-of-reference (PFOR) compression

Documents are rows with an integer ``doc_id`` and a ``text`` column. A word is a run of characters other than
ASCII whitespace. Nothing else in the library depends on this package.
"""
