"""Text corpus preprocessing for language model training.

Documents are rows with an integer ``doc_id`` and a ``text``. All operators handle edge cases the same way:

- Null text is treated as an empty string, and texts of any length are processed without truncation.
- A null id is a valid id and sorts last.
- Duplicate rows produce duplicate results, unless an operator documents otherwise.
- Empty input produces an empty DataFrame with the usual schema.
- An operator that adds columns overwrites input columns of the same names, and passes all others through.
"""
