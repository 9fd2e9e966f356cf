"""Preparing text corpora for language-model training.

Each module holds one operator on DataFrames and the job that applies it to a folder of tables
(``documents``, ``labels``, ``benchmark``, ``conversations``, ``embeddings``):

* ``chat`` - chat turns with typed content parts rendered through a reversible template
* ``exact_dedup`` - equal texts, found by merging sorted digest runs
* ``near_dedup`` - near copies, found by MinHash with tensored bands and checked on full sets
* ``simhash`` - near copies by fingerprints, compared at the anchors of a covering code
* ``repetition`` - phrases said over and over, found through sorted suffixes and collapsed
* ``vector_codes`` - vectors as short codes, with codebooks learned over metric trees
* ``decontamination`` - benchmark passages inside documents, found by winnowing
* ``toxicity``, ``quality``, ``language`` - classifiers trained on the tables themselves
* ``bpe`` - byte-pair encoding and decoding with a given vocabulary file
* ``secrets`` - credentials and random-looking strings
* ``sharding`` - a reproducible shuffle into shards of equal row counts
"""
