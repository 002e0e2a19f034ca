"""Preparation of text corpora for training language models, as Spark jobs.

Each module holds one operator. An operator takes a DataFrame and the names of
its id and text columns and returns a new DataFrame that holds the id and its
own columns, so further columns of the input never clash with them. ``queries``
applies the operators to the tables of a folder.
"""
