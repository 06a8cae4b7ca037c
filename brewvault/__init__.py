"""brewvault: a coffee-shop sales warehouse built on PySpark.

Raw point-of-sale lines and a daily search-interest signal are cleaned, enriched and
loaded into star schemas, daily marts and revenue reports, along two routes:

* transform-first (``etl``): type, deduplicate, impute, clip, scale, encode, enrich and
  validate the sales before loading a value-keyed star;
* load-first (``elt``): land the raw tables, then derive a wide fact, a day-keyed star
  and daily marts with SQL-style expressions.

Every operator is a ``DataFrame -> DataFrame`` function built from built-in Spark SQL
expressions, so Catalyst plans the whole route and nothing passes through the driver
except fitted scalars (medians, quartiles) and bounded configuration (classifier terms).
"""

__version__ = "0.1.0"
