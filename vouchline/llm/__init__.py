"""Operators that prepare a text corpus for training language models.

Documents are rows with an integer ``doc_id`` and a ``text`` column. ``vouchline.llm.queries`` applies each
operator to a directory of Parquet tables. The rest of the library does not depend on this package.
"""
