"""Preparation of text corpora for training language models.

Row-wise operators are column functions; operators that compare documents take a
DataFrame and return narrow tables keyed by document id.  ``stockflow.llm.queries``
applies each of them to the tables of one folder.
"""
