"""Operators that prepare text corpora for language-model training.

Each module holds one operator as a function from DataFrames to a DataFrame;
``queries`` binds them to a folder of Parquet tables. Nothing outside this
subpackage imports it.
"""
