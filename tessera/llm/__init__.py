"""Operators for preparing language-model training data.

Each module holds one operator with a general interface and a query function
``(spark, tables_dir)`` that applies it to a whole table:

* ``licences``     licence families of paragraphs
* ``bpe``          byte-pair encoding and decoding
* ``quotes``       quoted replies linked into conversations
* ``hilbert``      shards along a Hilbert curve over document metadata
* ``jaccard``      exact set-similarity join over word shingles
* ``quality``      document quality from attention over passages
* ``forest``       approximate nearest neighbours by hash prefixes
* ``content_sort`` exact duplicates by sorting whole texts
* ``toxicity``     toxicity from the nearest labelled examples
* ``mixing``       source mixtures by weighted fair queueing
"""
