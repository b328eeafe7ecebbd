"""Preparing text corpora for training language models, as Spark jobs.

One module per operator, each taking and returning DataFrames, and `queries`,
which applies every operator to a folder of tables. Nothing else in the
library imports this subpackage.
"""
