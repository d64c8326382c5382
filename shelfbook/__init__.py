"""shelfbook: stock, order and ledger analytics for online sellers, on Spark.

The package is a set of DataFrame operators over two signed ledgers (stock
movements and money entries) and the documents, orders, returns and imports
that post to them.  Read operators return report DataFrames; write operators
take a DataFrame of requests and return the rows they would add or change,
with a verdict per request, so a caller can write them out in one go.

Layout:

* ``sources``   - typed scans of the stored tables, import sheets, return feeds
                  and report sinks.
* ``functions`` - column-expression helpers (text trimming, keyword matching,
                  lenient numbers, display labels).
* ``operators`` - the business operators, one module per area.
* ``plans``     - ready-made jobs of ``(spark, folder)`` that read the tables
                  from a folder and run an operator with its standard settings.
* ``streaming`` - the Structured Streaming job for the return push feed.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
