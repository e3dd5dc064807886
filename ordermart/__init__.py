"""Order analytics on Apache Spark.

Turns raw JSON order and catalogue deliveries into clean staged tables, an
order-line fact, a customer dimension and revenue reports, with incremental
merges, type-2 history and data-quality checks.  Every job is a composition of
built-in DataFrame operations, so Catalyst plans it and the cluster runs it.

Layout:

* ``sources``   - payload schemas, readers for raw tables and lookups, writers.
* ``functions`` - column expressions: parsing, cleaning, pricing, keys.
* ``operators`` - table operations: dedup, joins, aggregates, ranking,
  merges, history and checks.
* ``plans``     - the datasets and reports built from the operators, and the
  entry points that run them over a folder of tables.
* ``streaming`` - the staged lines and the fact kept current from a stream.
"""

__version__ = "0.1.0"
