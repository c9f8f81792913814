"""Operators that turn raw documents into training data: filtering, deduplication and packing.

Each module holds one operator with its own DataFrame interface; ``queries``
applies them to the tables ``documents``, ``labels``, ``benchmark`` and
``pages`` of a folder.  Nothing else in the library imports this package.
"""
