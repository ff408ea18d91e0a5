"""Operators that turn a document corpus into training data for language models.

Each operator reads only the columns listed in its docstring, so other input columns never collide with its
internal ones. Functions that return documents preserve all input columns. Null text is treated as an empty
string, and empty input produces empty output. Intermediate tables are written to ``spark.checkpoint.dir``.
"""
