"""Operators that prepare large text corpora for language-model training.

Each module holds one operator over a ``documents`` table (``doc_id``, ``text``) and a
``run_*`` function that applies it to the stored tables.  Text-heavy operators work on
whole Arrow batches with numpy (:mod:`newsflow.llm.buffers`), the rest is DataFrame code.
"""
