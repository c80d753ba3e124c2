"""Operators that prepare text corpora for language-model training.

Every operator takes DataFrames and returns DataFrames; texts travel to Python in Arrow
batches and are processed as byte arrays, many texts at a time.
"""
