"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own general interface:

* ``fingerprints``   - invertible sketches of a text's passages and their differences
* ``neighbours``     - nearest vectors through learned, balanced partitions
* ``pseudonyms``     - keyed, format-preserving replacement of personal values
* ``near_copies``    - groups of near copies from tensored MinHash tables
* ``language_model`` - a hierarchical Pitman-Yor model and its text scores
* ``archive``        - content-addressed storage of WARC records
* ``quality``        - a quality classifier learned from positives and unlabelled text
* ``packing``        - token sequences filled by the sum-of-squares rule
* ``token_files``    - document lengths in flat token files
* ``mixing``         - sources mixed to target weights by hash thresholds
* ``contamination``  - passages of benchmark items found by one automaton
* ``resampling``     - documents drawn by their likeness to a target corpus
* ``filter_audit``   - what document filters remove in every order, in fair shares

``queries`` applies them to whole tables. ``words`` holds what they share.
"""
