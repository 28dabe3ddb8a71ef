"""Text corpus preprocessing for language model training.

Every operator takes a DataFrame of documents with ``doc_id`` and ``text`` columns. Unless documented
otherwise, edge cases are handled as follows:

* Null text is treated as empty, and invalid UTF-8 bytes as U+FFFD. Long texts are not truncated.
* A null ``doc_id`` is treated as a regular id. Duplicate rows are each counted and each produce a result.
* Empty input produces empty output.
* Extra columns are ignored. Columns added by an operator overwrite input columns of the same name.
"""
