"""Preparing text for language-model training.

Each module holds one operator over documents or pages and the job
``(spark, tables_dir)`` that applies it to a whole stored table:

* ``language``        - language identification from text, markup and host
* ``licenses``        - licence texts found inside documents
* ``repeats``         - passages that occur more than once in the corpus
* ``pages``           - main text of web pages
* ``token_files``     - token ids in seekable, compressed files
* ``contamination``   - benchmark passages inside documents
* ``near_duplicates`` - classes of near-identical documents
* ``quality_rules``   - rule-based quality with host verdicts
* ``model_scores``    - probability of texts under small trained models
* ``mixing``          - sampling sources to target weights
* ``shingle_join``    - documents that share most of their word sequences
* ``hard_negatives``  - close vectors of other labels, for contrastive training
* ``conversations``   - cheapest repairs of damaged conversations

``storage`` and ``words`` are their shared helpers.
"""
