"""Operators that prepare a text corpus for training language models.

Every module holds one operator as DataFrame -> DataFrame functions; ``queries`` applies them to
whole tables.  Nothing outside this subpackage imports it.
"""
