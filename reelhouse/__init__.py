"""reelhouse: Spark-native analytics and recommendations for a movie and TV catalog.

The package turns raw catalog exports into a clean catalog and answers questions
about it with DataFrame plans that Spark can distribute:

* ``sources``    read and write the catalog tables, CSV exports and text files
* ``functions``  Column expressions: number coercion, list parsing, ratings, whitespace
* ``operators``  DataFrame -> DataFrame building blocks (catalog snapshot, filters,
                 reports, facets, ranking, record repair, recommendation, analytics)
* ``plans``      named end-to-end jobs over a folder of catalog tables
* ``streaming``  Structured Streaming versions of ingest, upsert and recommendation

Callers own the SparkSession. Nothing here collects data to the driver.
"""

__version__ = "0.1.0"
