"""Operators that prepare text corpora for training language models.

Unless documented otherwise, each operator takes a DataFrame of documents with ``doc_id`` and ``text`` columns.
All other columns pass through, except that an output column overwrites an input column of the same name.
Long texts are never truncated, and empty input produces empty output.
A span is a ``struct<start, end>`` of zero-based UTF-8 byte offsets into the text, with ``end`` exclusive.
"""
