"""Test CSV round trips, season file I/O and atomic commits."""

import pytest
from hypothesis import strategies as st
from goalmouth.sources.commits import (
    CommitLog,
    ConcurrentCommitError,
    get_current_output,
    atomic_overwrite,
)
from goalmouth.sources.feed_files import read_feed_files
from goalmouth.sources.season_files import read_season_files, write_season_files
from tests.support import assert_same_rows, override_settings, table, values

cell_pieces = st.sampled_from(
    [
        '"',
        '""',
        ",",
        "\\",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "#",
        "\0",
        "\ufeff",
        "null",
        "é🏴",
    ]
)
cells = st.none() | st.lists(cell_pieces | st.text(max_size=2), max_size=4).map("".join)


def test_reader_maps_columns_by_header_and_derives_season_from_filename(
    spark, tmp_path
):
    windows_csv = b'\xef\xbb\xbfid,xG,player_name\r\n7,0.5," A, ""B"" "\r\n8,nan,NA\r\n'
    (tmp_path / "players_2023_24.csv").write_bytes(windows_csv)
    (tmp_path / "players_2024_25.csv").write_text("games,Key Passes,id\n3.0,12,9\n")
    players_df = read_season_files(
        spark, tmp_path, "players", defaults={"league": "North", "country": "Inland"}
    )
    columns = (
        "league",
        "season_label",
        "id",
        "xg",
        "player_name",
        "games",
        "key passes",
    )
    assert values(players_df.orderBy("row_no"), *columns) == [
        ("North", "2023_24", 7, 0.5, ' A, "B" ', None, None),
        ("North", "2023_24", 8, None, None, None, None),
        ("North", "2024_25", 9, None, None, 3, "12"),
    ]
    assert values(read_season_files(spark, tmp_path, "players", ["2024_25"]), "id") == [
        9
    ]


@pytest.mark.parametrize("line_breaks", [False, True])
def test_large_file_is_split_into_partitions_and_preserves_row_order(
    spark, tmp_path, line_breaks
):
    (tmp_path / "players_2023_24.csv").write_text(
        "id\n" + "".join(f"{number}\n" for number in range(20_000))
    )
    with override_settings(spark, {"spark.sql.files.maxPartitionBytes": "10000"}):
        players_df = read_season_files(
            spark, tmp_path, "players", line_breaks=line_breaks
        )
        assert players_df.rdd.getNumPartitions() >= 10
        assert values(players_df.orderBy("row_no"), "id") == list(range(20_000))


def test_missing_season_or_dataset_raises(spark, tmp_path):
    (tmp_path / "players_2023_24.csv").write_text("id\n7\n")
    with pytest.raises(FileNotFoundError, match="2024_25"):
        read_season_files(spark, tmp_path, "players", ["2023_24", "2024_25"])
    with pytest.raises(FileNotFoundError, match="shots"):
        read_season_files(spark, tmp_path, "shots")


def test_edge_case_labels_and_empty_seasons_round_trip(spark, tmp_path):
    labels = ["2023_24", "2024/25 [cup] 100%", ""]
    players_df = table(
        spark,
        "raw_players",
        *({"row_no": n, "season_label": label} for n, label in enumerate(labels)),
    )
    write_season_files(
        players_df, str(tmp_path), "players", seasons=[*labels, "2030_31"]
    )
    assert (tmp_path / "players_2023_24").is_dir()
    assert_same_rows(
        values(read_season_files(spark, tmp_path, "players", [*labels, "2030_31"])),
        values(players_df),
    )


def test_saved_responses_are_read_as_feed_tables(spark, tmp_path):
    bodies = {
        "leagues/country=Inland/league=North Cup/season=2023/matches.json": "[\n]",
        "shots/007.json": "{}",
    }
    for relative_path, body in bodies.items():
        (tmp_path / relative_path).parent.mkdir(parents=True)
        (tmp_path / relative_path).write_text(body)
    feeds = read_feed_files(spark, tmp_path)
    assert values(feeds["feed_leagues"]) == [
        ("North Cup", "Inland", 2023, "matches", "[\n]")
    ]
    assert values(feeds["feed_shots"]) == [("007", "{}")]


def test_atomic_overwrite_replaces_output_only_on_success(spark, tmp_path):
    with atomic_overwrite(spark, tmp_path) as first_path:
        assert get_current_output(spark, tmp_path) == str(tmp_path)
    with pytest.raises(OSError), atomic_overwrite(spark, tmp_path):
        raise OSError("disk full")
    assert get_current_output(spark, tmp_path) == first_path
    with atomic_overwrite(spark, tmp_path) as second_path:
        assert get_current_output(spark, tmp_path) == first_path
    assert get_current_output(spark, tmp_path) == second_path


def test_commit_log_returns_latest_version(spark, tmp_path):
    log = CommitLog(spark, tmp_path)
    for version in range(12):
        log.publish({"after": version}, after=version)
    assert log.latest() == (12, {"after": 11})


def test_concurrent_commit_fails_for_second_writer(spark, tmp_path):
    CommitLog(spark, tmp_path).publish({"by": "first"}, after=0)
    with pytest.raises(ConcurrentCommitError):
        CommitLog(spark, tmp_path).publish({"by": "second"}, after=0)
    assert CommitLog(spark, tmp_path).latest() == (1, {"by": "first"})
