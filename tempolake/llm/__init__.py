"""Prepare text corpora for language model training: filter, deduplicate, mix and tokenize.

Document operators expect a DataFrame with an integer `doc_id` column and a `text` column. No other
part of the library imports this package, and it is the only one that runs Python on the executors.
"""
