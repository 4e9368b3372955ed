"""Preparing text and vectors for training language models.

Each module holds one operator over DataFrames, with the job that applies it to a data
folder:

* ``exact_dedup``     groups of identical texts.
* ``near_dedup``      groups of nearly identical texts, by MinHash.
* ``line_dedup``      runs of words that repeat across documents, by prefix doubling.
* ``surrogates``      personal data replaced by invented values of the same kind.
* ``toxicity``        a classifier over character n-grams.
* ``quality``         a classifier over document statistics.
* ``language_model``  how likely each document's words are, read from both sides.
* ``nearest``         exact nearest neighbours of vectors.
* ``pieces``          encoding text with a sentence-piece vocabulary, and decoding it.
* ``packing``         token sequences of one length, cut from the whole corpus.
* ``token_files``     token ids in compact binary files, and reading them back.
* ``hard_negatives``  other classes' vectors close to an anchor's own positives.
* ``fill_in_middle``  documents turned so that a model learns to fill gaps.
"""
