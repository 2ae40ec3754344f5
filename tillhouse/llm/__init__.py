"""Text corpus preparation for language model training: filtering, deduplication, redaction and tokenisation.

Operators take DataFrames of documents (``doc_id``, ``text``), pages or vectors. Unless documented otherwise:

* all input rows and columns are preserved, including duplicate rows, and result columns are added;
* an added column overwrites an input column of the same name, and all other columns are unchanged;
* null text is treated as empty, text is never truncated, and empty input produces empty output.

Nothing else in the library depends on this package.
"""
