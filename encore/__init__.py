"""encore: music listening analytics on Apache Spark.

The package turns the raw inputs of a listening service (track catalog, artist profiles
from two services, listener accounts, delivered play events, landed API responses, a
mutable staging table and two generated tables) into charts, lookups, searches,
per-listener rankings, quality audits, a star schema, recommendations and streaming
charts. Every operator is a DataFrame -> DataFrame function; the jobs in
``encore.plans`` read the raw tables from a folder and run them.
"""

__version__ = "0.1.0"
