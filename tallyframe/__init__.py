"""tallyframe: batch analytics over emergency-call, movie-rating, sensor and registry tables.

Every analysis is a function that takes and returns lazy Spark DataFrames, so Catalyst
plans the whole query (pruning, pushdown, partial aggregation) and the caller chooses the
action or sink.  Sub-packages:

- ``sources``: table loading (Parquet, CSV, JSON Lines, JDBC) and safe table replacement.
- ``functions``: column expressions (strict date parsing, epoch conversion).
- ``operators``: reusable relational building blocks (ranking, layout, merging, schemas).
- ``plans``: the analyses themselves, one module per dataset.
- ``streaming``: the same analyses kept up to date over arriving files.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
