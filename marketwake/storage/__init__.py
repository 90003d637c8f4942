"""Storage layer: data lake tables and an optional JDBC warehouse."""
