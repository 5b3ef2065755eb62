"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own general interface, and a function
of ``(spark, tables_dir)`` that applies it to a folder of tables:

* ``language``        - language identification with calibrated rejection;
* ``fingerprints``    - near-duplicate groups by 64-bit fingerprints;
* ``contamination``   - benchmark passages found in training text;
* ``mixing``          - sources mixed to target weights;
* ``token_store``     - token ids in directly addressable files;
* ``credentials``     - leaked credentials in text;
* ``toxicity``        - toxic text, tolerant of disguised insults;
* ``importance``      - sampling text that resembles a target corpus;
* ``neighbours``      - approximate nearest neighbours over a graph;
* ``web_archive``     - web pages written to and read from WARC files;
* ``spelling``        - spelling variants of words and the forms they stand for;
* ``packing``         - token sequences of one length without padding;
* ``conversations``   - conversations repaired so that roles take turns.
"""
