"""Reading and writing tables: Parquet folders, CSV and JSON Lines exports, document stores,
relational databases over JDBC, and safe replacement of a table by its own summary."""
