"""Spark jobs for star ratings and review text.

Package layers, each depending on the ones listed before it:

``functions``   column expressions: parsing, tokenization, age groups, report formatting
``runtime``     session setup, shared file system access, size checks and checkpoints
``operators``   domain-agnostic DataFrame operations
``sources``     readers, writers and updatable tables
``plans``       analyses, implemented as DataFrame transformations
``models``      prediction, classification and clustering models
``streaming``   streaming queries that update results as files arrive
``jobs``        file-to-file jobs run by the CLI
``queries``     registry of named analyses over a directory of Parquet tables
"""

__version__ = "0.1.0"
