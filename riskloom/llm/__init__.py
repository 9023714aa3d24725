"""Text corpus preprocessing for language-model training.

Operators take a DataFrame with an integer ``doc_id`` and a string ``text``. Unless documented
otherwise, null text is treated as empty, null is a valid id, duplicate rows count as copies of the
document, and empty input produces empty output. Other columns never affect the result. When they
are passed through, an output column overwrites any input column with the same name.

Nothing else in the library depends on this package.
"""
