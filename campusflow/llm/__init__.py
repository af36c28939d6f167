"""Operators that prepare a text corpus for training language models.

Every operator takes a ``documents`` table (``doc_id``, ``text`` and, where it says
so, ``source`` or ``lang``) or an ``embeddings`` table and returns a DataFrame.
Columns it doesn't need are ignored.  ``queries`` holds the jobs over whole tables.
"""
