"""Reader for feed responses stored as one JSON file each:

<folder>/leagues/country=<country>/league=<league>/season=<first year>/{matches,teams,players}.json
<folder>/shots/<match id>.json
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from goalmouth.schema import FEED_TABLES

# Table name -> (subfolder, partition columns, column derived from the file name).
_LAYOUTS = {
    "feed_leagues": (
        "leagues",
        ["country string", "league string", "season int"],
        "dataset",
    ),
    "feed_shots": ("shots", [], "match_id"),
}


def read_feed_files(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read the files as the tables `feed_leagues` and `feed_shots`, with each file's raw text in `body`."""
    tables = {}
    for table, (subfolder, partition_columns, file_name_column) in _LAYOUTS.items():
        reader = spark.read.schema(", ".join(["body string", *partition_columns]))
        text_df = reader.text(
            f"{folder}/{subfolder}", wholetext=True, pathGlobFilter="*.json"
        )
        feed_df = text_df.selectExpr(
            "*",
            f"substring_index(_metadata.file_name, '.json', 1) AS {file_name_column}",
        )
        tables[table] = feed_df.select(*FEED_TABLES[table])
    return tables
