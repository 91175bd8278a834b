"""Analytical queries over the warehouse: teams, players, matches, shot situations and form.

Every job takes a SparkSession and a table source and returns a DataFrame. Each module has a companion `_sql`
module with equivalent DuckDB queries, which the tests use as a reference.
"""
