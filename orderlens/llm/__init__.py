"""Preparation of text corpora for training language models.

Each module holds one operator over a table of documents (or pages): token counting, byte-level
BPE encoding, near-duplicate joins, toxicity scoring, benchmark decontamination, licence scans,
repeated-passage removal, exact deduplication, personal-data detection, URL filtering, Merkle
manifests, phrase mining and chat formatting.
``orderlens.llm.queries`` applies them with production settings to the tables of one folder.
"""
