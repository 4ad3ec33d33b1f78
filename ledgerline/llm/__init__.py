"""Preparing text corpora for training language models.

One module per job; each has an operator on DataFrames and a thin query of
``(spark, base_dir)`` over the shared text tables. Nothing outside this
subpackage imports it.
"""
