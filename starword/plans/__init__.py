"""Analyses implemented as DataFrame transformations. They do not read or write files.

Throughout this package, ``ratings`` and ``reviews`` may contain nulls and duplicates, while
``movies`` and ``users`` have one row per id, as returned by the readers in ``starword.sources``.
"""
