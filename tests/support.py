"""Helpers for building small tables and comparing results."""

import math
import re
from contextlib import contextmanager
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import hypothesis

from goalmouth.schema import TABLE_TYPES
from goalmouth.session import create_literal_df

_SPARK_TYPE_NAMES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}

# Each example runs a Spark job over many generated rows, so limit the example count and skip shrinking.
few_examples = hypothesis.settings(
    max_examples=12,
    deadline=None,
    derandomize=True,
    phases=[hypothesis.Phase.generate],
    suppress_health_check=list(hypothesis.HealthCheck),
)


def table(spark, name, *rows):
    """Build a DataFrame from dicts using the named table's schema. Omitted columns are null."""
    schema = TABLE_TYPES[name]
    assert all(set(row) <= set(schema) for row in rows)
    return create_literal_df(
        spark, [[row.get(column) for column in schema] for row in rows], **schema
    )


def values(df, *columns):
    """Collect rows as tuples, or as scalars if exactly one column is requested."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return [row[0] for row in rows] if len(columns) == 1 else rows


def open_duckdb(data_dir):
    """Open a DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    return connection


def _sort_key(row):
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        round(value, 7)
        for value in row
        if isinstance(value, float) and not math.isnan(value)
    ]


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(actual, expected, ordered=False):
    """Assert that the rows match within floating-point tolerance."""
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{tuple(actual_row)} != {tuple(expected_row)}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def spark_types(relation):
    """Return a DuckDB relation's schema in the format of Spark's `dtypes`."""
    type_names = [str(column_type).lower() for column_type in relation.types]
    return [
        (name, _SPARK_TYPE_NAMES.get(type_name, type_name))
        for name, type_name in zip(relation.columns, type_names)
    ]


def assert_matches_sql(df, data_dir, sql, ordered=False):
    """Assert that the schema and rows of `df` match a DuckDB query over the same tables."""
    expected = open_duckdb(data_dir).sql(sql)
    assert df.dtypes == spark_types(expected), f"{df.dtypes} != {spark_types(expected)}"
    assert_same_rows(values(df), expected.fetchall(), ordered)


def get_physical_plan(df):
    """Return the physical plan as text: the final plan if `df` has run, otherwise the initial plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def assert_scalable_plan(df):
    """Assert that the plan has no cross joins, row-at-a-time Python UDFs or single-partition windows."""
    plan = get_physical_plan(df)
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    ), plan
    assert not re.search(
        r"Window .*\n(.*Sort .*\n)?.*Exchange SinglePartition", plan
    ), plan


@contextmanager
def override_settings(spark, changes):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def make_small_delivery(spark, match_id=1, shooter_id=7, name="Ada"):
    """Build raw tables with one match, its home team stats, one player, one valid shot and one shot by an unknown team."""
    league_season = {"league": "North", "season_label": "2023_24"}
    kick_off = f"2023-08-{10 + match_id} 15:00:00"
    teams = {
        "h": "{'id': 1, 'title': 'North Town'}",
        "a": "{'id': 2, 'title': 'South City'}",
    }
    shot = {
        "match_id": match_id,
        "player_id": shooter_id,
        "h_team": "North Town",
        "a_team": "Nowhere",
        "xg": 0.25,
    }
    rows = {
        "raw_matches": [
            {"id": match_id, "country": "Inland", "datetime": kick_off, **teams}
        ],
        "raw_shots": [
            shot | {"id": 10 * match_id, "h_a": "h"},
            shot | {"id": 10 * match_id + 1, "h_a": "a"},
        ],
        "raw_players": [{"id": 7, "player_name": name, "position": "F"}],
        "raw_team_stats": [{"team_name": "1", "h_a": "h", "date": kick_off}],
    }
    return {
        dataset: table(
            spark,
            dataset,
            *(
                league_season | {"row_no": row_no} | row
                for row_no, row in enumerate(records)
            ),
        )
        for dataset, records in rows.items()
    }


class LeagueBuilder:
    """Builds the stored tables one match at a time. Teams and players have integer IDs and names such as T1 and P1."""

    def __init__(self, spark):
        self.spark = spark
        self.matches = []
        self.shots = []
        self.stats = []
        self.names = {}
        self.raw = {}

    def match(self, score=(0, 0), season=1, **overrides):
        match_id = len(self.matches) + 1
        ids = {
            "match_id": match_id,
            "season_id": season,
            "home_team_id": 1,
            "away_team_id": 2,
        }
        kick_off = datetime(2023, 8, 1) + timedelta(match_id)
        result = {
            "match_date": kick_off,
            "home_goals": score[0],
            "away_goals": score[1],
        }
        self.matches.append(ids | result | overrides)
        return self

    def shoot(self, xg, goals=0, shots=1, team=1, player=1, **overrides):
        """Add shots to the latest match, assigning all the xG to the first shot."""
        for index in range(shots):
            ids = {
                "shot_id": len(self.shots),
                "match_id": len(self.matches),
                "team_id": team,
                "player_id": player,
            }
            attempt = {
                "xg_value": Decimal(0 if index else xg),
                "is_goal": index < goals,
                "situation": "Penalty",
            }
            self.shots.append(ids | attempt | overrides)
        return self

    def figures(self, **overrides):
        """Add a row of team stats to the latest match."""
        self.stats.append(
            {"stat_id": len(self.stats), "match_id": len(self.matches), "team_id": 1}
            | overrides
        )
        return self

    def run(self, job, *columns, **job_kwargs):
        rows = {
            "seasons": [
                {"season_id": n, "season_name": f"202{n + 2}/2{n + 3}", "league": "L"}
                for n in (1, 2, 3)
            ],
            "teams": [{"team_id": n, "team_name": f"T{n}"} for n in (1, 2)],
            "players": [
                {"player_id": n, "full_name": self.names.get(n, f"P{n}")}
                for n in (1, 2, 3, 4)
            ],
            "league_matches": self.matches,
            "shots": self.shots,
            "team_match_stats": self.stats,
            **self.raw,
        }
        tables = {
            name: table(self.spark, name, *records) for name, records in rows.items()
        }
        return values(job(self.spark, tables, **job_kwargs), *columns)


def count_jobs_started(spark):
    """Return how many jobs the application has started so far."""
    return spark._jsc.sc().dagScheduler().numTotalJobs()


def count_rows_read_since(spark, first_job_id):
    """Count the rows read from files by all jobs from `first_job_id` onwards."""
    context = spark._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    jobs = map(
        spark.sparkContext.statusTracker().getJobInfo,
        range(first_job_id, count_jobs_started(spark)),
    )
    stage_ids = {stage_id for job in jobs if job for stage_id in job.stageIds}
    return sum(
        context.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
    )


def count_rows_scanned(df):
    """Run a query and count the rows produced by its Parquet scans."""
    df.collect()

    def sum_scan_rows(node):
        name = node.nodeName()
        if name == "AdaptiveSparkPlan" or name.endswith("QueryStage"):
            return sum_scan_rows(
                node.executedPlan() if name == "AdaptiveSparkPlan" else node.plan()
            )
        if name.startswith("Scan parquet"):
            return node.metrics().apply("numOutputRows").value()
        return sum(
            sum_scan_rows(node.children().apply(index))
            for index in range(node.children().size())
        )

    return sum_scan_rows(df._jdf.queryExecution().executedPlan())
