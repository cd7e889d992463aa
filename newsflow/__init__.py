"""newsflow: a Spark-native pipeline that studies how share prices react to news.

Articles are scraped, cleaned and linked to companies through an alias dictionary;
minute bars are reduced to prices and looked up at fixed horizons after each article;
the returns are labelled and fed to text classifiers.  Every step is a DataFrame job.

Layout:

* ``newsflow.functions``  -- Column -> Column expressions (text, time, encoding).
* ``newsflow.operators``  -- DataFrame -> DataFrame building blocks.
* ``newsflow.sources``    -- readers and writers for the on-disk formats.
* ``newsflow.plans``      -- end-to-end jobs over a folder of tables.
* ``newsflow.streaming``  -- Structured Streaming versions of the ingest jobs.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
