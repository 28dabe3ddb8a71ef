"""Web access-log analytics on Apache Spark.

``functions`` provides column expressions, ``operators`` provides DataFrame transformations, ``models``
trains models on traffic data, ``sources`` reads and writes tables, ``plans`` and ``streaming`` contain
the jobs that persist results, and ``queries`` runs any of them against a directory of tables. The
optional ``llm`` package preprocesses text corpora.
"""

__version__ = "0.2.0"
