"""Operators that prepare a text corpus for training language models.

token_counts        unigram token counts per text
threads             conversation thread reconstruction from quoted text
quality_rules       outlier detection on document statistics, per language and source
quality_classifier  quality scoring learned from heuristic labelling functions
languages           language identification
simhash             near-duplicate clustering
sketches            mergeable sketches for estimating containment between texts
repeats             detection of long passages duplicated from an earlier document
mixing              training data ordering that matches target source weights
bpe                 byte-pair encoding and decoding

The operators take tables with an integer ``doc_id`` and a ``text`` column; some also read ``lang``
and ``source``. ``kernels`` contains the array code that runs inside their tasks, and ``queries``
applies them to a folder of standard tables.
"""
