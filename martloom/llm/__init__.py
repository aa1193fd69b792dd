"""Operators that turn a crawl of documents into training data.

Every operator takes DataFrames and column names, works on whole texts and
returns a DataFrame; none of them changes its input columns. ``queries`` holds
one ready-made job per operator over a folder of tables.
"""
