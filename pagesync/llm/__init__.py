"""Operators that prepare text corpora for language-model training.

Modules:
    texts        words of text batches as numpy arrays; running a function over text batches
    sharding     hash records into fixed virtual slots and keep a versioned slot-to-shard map
    chat         render conversations for training, with escaping proven by a round trip
    near_dups    near-duplicate classes from Order MinHash sketches and banded alignment
    bpe          byte-level BPE encoding and decoding with a rank queue
    pitman_yor   hierarchical Pitman-Yor language model, trained and scored on the corpus
    quality      repetition counts and compression bands
    overlap      benchmark passages in documents by Wu-Manber search
    language     language identification by naive Bayes over hashed character n-grams
    warc         web archives: deduplicated writing and sequential reading
    licenses     license mentions by ordered signature rules
    spelling     spelling variants of corpus words by bidirectional FM-index search
    divergence   vocabulary differences between sources, counted through a minimal transducer
    quality_model  quality classifier over hashed word n-grams, trained from labels
    jobs         the operators applied to the stored tables of a corpus folder

Nothing outside this package imports it.
"""
