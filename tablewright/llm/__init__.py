"""Preparing text corpora for language-model training.

Every operator takes a DataFrame of documents (any columns; the id and text column names
are arguments) and returns a DataFrame, so a corpus never has to fit on one machine.

* ``simhash``       - groups of near-identical texts, by 64-bit fingerprints
* ``substrings``    - passages that an earlier document holds already
* ``vectors``       - groups of near-identical embeddings
* ``decontaminate`` - documents that hold benchmark texts
* ``licenses``      - licence notices and where they stand
* ``privacy``       - personal data, and the words that would give it away
* ``language``, ``toxicity``, ``quality`` - classifiers, trained on labelled rows
* ``resampling``    - documents drawn by likeness to a target collection
* ``archives``      - web pages in WARC archives, written and read back
* ``conversations`` - faulty turns found and mended at least cost
* ``packing``       - token sequences of a fixed size with little room left over
* ``jobs``          - each of them applied to a folder of tables
"""
