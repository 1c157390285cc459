"""Preparation of text corpora for language-model training.

Independent of the graph modules: nothing else in the library imports this
subpackage.
"""
