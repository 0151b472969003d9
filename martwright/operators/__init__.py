"""Generic DataFrame operators for warehouse loads. All of them tolerate skewed keys.

Column names must be plain SQL identifiers; those with a leading underscore are reserved.
"""
