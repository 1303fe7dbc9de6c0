"""Corpus preparation for language-model training, as Spark jobs.

Each module holds one operator that takes and returns DataFrames; ``queries``
applies the operators to the tables of a folder.
"""
