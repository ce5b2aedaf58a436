"""relkit: relational analytics on keyed supply, school, staff and privilege tables.

Every job is a lazy Spark DataFrame plan: filters and projections reach the
Parquet scan, joins and aggregations are planned by Catalyst and re-planned by
adaptive execution at run time. Subpackages:

- ``sources``: declared schemas, batch and stream readers, snapshot locations.
- ``functions``: column expressions and row helpers shared by the operators.
- ``operators``: reusable relational building blocks (quantified queries,
  relational division, constraint audits, table mutations, views, grants,
  sketches).
- ``plans``: the named jobs built from those operators.
- ``streaming``: Structured Streaming versions of the ingest and counter jobs.
"""

__version__ = "0.1.0"
