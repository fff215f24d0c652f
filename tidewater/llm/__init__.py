"""Preparation of text corpora for language-model training.

Each module holds one operator over a table of documents (``doc_id``, ``text``, ``source`` ...), web pages or
embeddings; ``queries`` applies them to a folder of tables. Three helpers are shared: ``texts`` scans words in
Arrow string columns with numpy, ``ranges`` splits a key's range evenly, ``storage`` keeps intermediate tables in
the cluster's shared folder.
"""
