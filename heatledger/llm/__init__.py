"""Operators that prepare a text corpus for training a language model.

Nothing else in heatledger imports this package.

Documents are DataFrames with a ``text`` column, plus a ``doc_id`` column where an operator requires it.
Unless its docstring says otherwise, an operator

- returns one row per input row, including duplicates, and no rows for empty input;
- preserves all input columns, overwriting any that share a name with an output column;
- processes each text without truncation, and treats null text as an empty string.
"""
