"""ledgerflow: incremental loading and dimensional modelling on Spark.

The library reads new and changed rows of operational tables, gates their keys
and upserts them into a bronze layer with a saved cursor and an audit log;
cleans them into silver views; builds a gold sales star (customer and item
dimensions and a line-grain sales fact); and reports declared not-null,
uniqueness and referential checks.  Every step is a DataFrame function, so the
work runs on Spark executors and Catalyst plans it.
"""

__version__ = "0.1.0"
