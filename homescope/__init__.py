"""Property listing analytics on Spark.

Clean and impute listing tables, build lookup and nearest-amenity features,
profile and cluster listings, train price models, recommend listings and
measure how well hospitals cover each planning area, all as DataFrame
operators over Spark SQL and MLlib.

Layout:

* ``sources``   -- table schemas, readers, lookup store, CSV sink, stored pages
* ``functions`` -- column expressions (text cleaning, geodesy, bands, arrays)
* ``operators`` -- DataFrame-in, DataFrame-out operators
* ``plans``     -- end-to-end jobs taking ``(spark, data_dir)``
* ``streaming`` -- Structured Streaming ingestion of browsing events
"""

__version__ = "0.1.0"
