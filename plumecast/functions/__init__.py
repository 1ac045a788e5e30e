"""Native Spark column expressions. Parameters of type ``str`` accept a column name or a SQL expression."""
