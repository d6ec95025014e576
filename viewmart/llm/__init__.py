"""Text corpus preparation for language model training. Nothing else in viewmart depends on this package.

Operators:

``quality``          supervised quality classifier over subword embeddings
``jaccard``          near-duplicate detection using an exact similarity join on word shingles
``substrings``       detection of substrings duplicated from earlier documents using FM-indexes
``decontamination``  benchmark contamination detection using winnowing
``ngram_model``      Kneser-Ney n-gram language model of a corpus
``perplexity``       perplexity scoring under that model
``token_counts``     BPE token counts per text
``bpe``              byte-pair encoding and decoding
``nearest``          exact top-k search by inner product
``chat``             conversations from event logs, rendered with a loss mask
``warc``             web archives as tables of chunks

``queries`` provides a built-in ``(spark, data_dir)`` entry point for each. The other modules are shared utilities.
"""
