"""tessera: forum, text, search, learning and transport analytics as Spark DataFrame jobs.

The package is a library of pure ``DataFrame -> DataFrame`` operators
(``tessera.operators``), column-level helpers (``tessera.functions``),
readers and writers (``tessera.sources``), incremental jobs
(``tessera.streaming``) and ready-made jobs over a folder of Parquet tables
(``tessera.plans``).
"""

__version__ = "0.1.0"
