"""Prepare a text corpus for language-model training.

Operators take DataFrames of documents and require only the columns listed in their docstrings.
Unless documented otherwise, the following applies to every operator:

- Each input row, including duplicates, produces one output row. Empty input gives empty output.
- All columns are nullable. Null text is treated as an empty string.
- Text is never truncated. A task's memory usage scales only with its longest text.
- Extra columns pass through, whatever their names. Output columns replace those of the same name.
"""
