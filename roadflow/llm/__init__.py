"""Preparing text corpora for language-model training.

Each module holds one operator over tables of documents or pages; ``queries``
applies them to a data folder.  Whole texts are read, null texts count as empty
unless an operator says otherwise, extra columns are ignored.
"""
