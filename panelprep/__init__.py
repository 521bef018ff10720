"""panelprep: clean, profile and model dirty customer-month panels on Spark.

Every operator is a plain ``DataFrame -> DataFrame`` function (or a function
returning a small summary ``DataFrame``) built from Spark SQL expressions,
windows, aggregations and joins, so it composes with ``DataFrame.transform``
and lets Catalyst prune columns and push filters into the scan.
"""

__version__ = "0.1.0"
