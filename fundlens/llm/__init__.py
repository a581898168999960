"""Preparing text corpora for language-model training.

Each module holds one operator as functions from DataFrame to DataFrame;
``queries`` applies them to the tables of a folder.
"""
