"""Operators that prepare a text corpus for training language models. See README.md in this package for a guide.

All operators follow three conventions. Null text is treated as an empty string. Only the columns named in the
docstring are read, so other columns never collide with output columns. Empty input produces empty output.
"""
