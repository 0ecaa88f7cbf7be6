"""Preparation of language-model training data as Spark jobs.

Each module holds one operator: near-duplicate search on embeddings and on texts, secret,
personal-data and licence scans, source mixing, language identification, benchmark
decontamination, toxicity scoring and repeated-line removal.
"""
