"""Operators that turn a raw text corpus into training data for language models.

Unless documented otherwise, an operator preserves all input rows and columns and adds its output
columns, replacing any input column of the same name. Null text is treated as an empty string.
"""
