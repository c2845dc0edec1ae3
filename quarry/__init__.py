"""quarry: PySpark jobs for word statistics, news-feed ingestion and order streams.

The library is a set of composable ``DataFrame -> DataFrame`` transforms
(``quarry.operators``), column expressions (``quarry.functions``), readers and
writers (``quarry.sources``, ``quarry.sinks``), Structured Streaming jobs
(``quarry.streaming``) and ready-made plans that run a whole job over a folder of
tables (``quarry.plans``).
"""

__version__ = "0.1.0"
