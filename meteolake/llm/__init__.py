"""Preparation of text corpora for language-model training.

Duplicate removal, tokenisation, quality and toxicity scoring, chat formatting and sequence packing, each as a
function from DataFrames to a DataFrame.  ``queries`` applies them to the corpus tables of a folder.
"""
