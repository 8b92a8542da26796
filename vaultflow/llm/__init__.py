"""Operators that prepare a text corpus for language-model training.

Each module holds one operator with a general interface on DataFrames, and a
function of (spark, folder of tables) that applies it to a whole table.
"""
