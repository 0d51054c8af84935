"""Text corpus preprocessing for language model training.

Each operator transforms DataFrames or builds a column expression. Operators read only the columns
named in their docstrings, so extra columns are safe to include. The rest of the library does not
depend on this package.
"""
