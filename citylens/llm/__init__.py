"""Operators that prepare text corpora for language-model training.

Each module holds one operator on DataFrames of documents; ``queries`` applies
them to the tables of a data folder. Nothing else in the library imports this
package.
"""
