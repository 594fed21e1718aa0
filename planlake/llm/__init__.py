"""Operators that turn raw documents and web pages into training data for language models.

Every operator takes a DataFrame and returns it with additional columns. All operators share the
following contract; operator-specific behaviour is described in each docstring:

* Text is read in full, without truncation. Null text is treated as empty unless stated otherwise.
* Each input row produces exactly one output row, so empty input produces empty output.
* Rows with the same id and text count as one document and get the same result. Rows that share only
  an id, or have a null id, are separate documents. Documents are ordered by id, nulls last.
* Other columns pass through unchanged, regardless of their names. An input column with the same
  name as an output column is overwritten.
"""
