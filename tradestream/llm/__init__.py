"""Text corpus preprocessing for language model training.

Each operator is a DataFrame transformation in its own module; `queries` applies the operators to
the tables in a data directory. Nothing else in the library depends on this package.
"""
