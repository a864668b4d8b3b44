"""Preparing text corpora for language-model training.

Quality and toxicity scores, duplicate and boilerplate removal, benchmark
decontamination, licence, secret and URL rules, fingerprints and tokenization, each
over a ``documents`` (or ``pages``) DataFrame. Every module holds one operator with a
general interface; :mod:`lakeops.llm.queries` applies them to the stored tables.
"""
