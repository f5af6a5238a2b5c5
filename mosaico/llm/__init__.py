"""Operators that turn a crawled text corpus into training data.

Each module holds one operator with a general interface; ``queries`` applies
them to whole tables. Nothing outside this subpackage imports it.
"""
