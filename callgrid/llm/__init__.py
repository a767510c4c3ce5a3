"""Preparing text corpora for language-model training.

Each module holds one operator over DataFrames of documents or web pages:

* ``licenses``        - licence texts recognised sentence by sentence
* ``mixing``          - choosing documents so that sources meet target weights
* ``page_text``       - main text of web pages, by differencing near pages
* ``quality``         - quality scores learnt from preference pairs
* ``near_duplicates`` - groups of documents with nearly equal wording
* ``contamination``   - benchmark passages found through a positional index
* ``shards``          - reproducible shuffle into shards and slots
* ``warc``            - web archives: a data source and a writer
* ``language``        - language of each document
* ``fingerprints``    - similarity digests of improbable features
* ``hard_negatives``  - near rows of other labels, for training embeddings
* ``chat_format``     - conversations as training texts that read back the same
* ``chat_repair``     - cheapest edits that restore the turns of a conversation

``queries`` applies each of them to the stored tables.
"""
