"""Preparing text corpora for language-model training: extraction from web pages, WARC
archives, deduplication, toxicity scoring, benchmark decontamination, source mixing,
sharding and token files. Each module holds one operator; ``jobs`` applies them to tables.
"""
