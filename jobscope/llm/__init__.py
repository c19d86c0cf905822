"""Preparing text for training language models, as Spark jobs.

One module per operator, each working on DataFrames of any source:

* ``language``   which language a text is written in
* ``dedup``      groups of near-identical texts
* ``personal``   personal data in texts, found and masked
* ``mixing``     how often each source is used, and when in training
* ``pieces``     SentencePiece ids of texts, and texts of ids
* ``weblists``   allow and block rules for URLs
* ``scoring``    log-probability of texts under an n-gram model
* ``quality``    cleaning texts line by line
* ``neighbours`` nearest vectors
* ``chat``       conversations as one training text with a loss mask

``jobs`` holds the ready-made jobs over a folder of tables. ``arrowtext`` and
``contexts`` hold the NumPy helpers that several operators share.
"""
