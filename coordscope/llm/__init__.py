"""Operations that prepare a text corpus for training language models.

Each module holds one operator over a table of documents (or web pages). ``queries`` applies them
to a folder of tables with the parameters used in production. Nothing outside this package
imports it.
"""
