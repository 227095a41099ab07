"""Operators that turn a raw corpus into training data for language models.

``language``         identifies the language of a text with a byte-level convolutional network
``url_filter``       allows or blocks URLs using rules and character-level language models
``near_duplicates``  clusters near-duplicate texts using MinHash with tensored banding
``fingerprints``     computes short, similarity-preserving text signatures
``personal_data``    detects and masks PII such as email addresses, phone and account numbers
``secret_scan``      detects and masks passwords and keys in source code and configuration
``token_counts``     counts tokens without materializing them
``mixing``           upsamples and downsamples sources to match their target weights
``packing``          packs tokenized documents into fixed-length sequences
``neighbours``       runs nearest-neighbour search over embeddings with a k-means tree

Each operator takes and returns a DataFrame. ``queries`` applies them to a folder of tables. The
rest of the library does not depend on this package.
"""
