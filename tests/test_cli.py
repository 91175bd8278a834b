"""End-to-end CLI tests, from hand-written season files to reports."""

import csv

import pytest

from goalmouth.cli import main

KICK_OFF = "2030-08-11 20:00:00"

SEASON_FILES = {
    "matches": [
        ["id", "isResult", "h", "a", "goals", "datetime"],
        [
            1,
            True,
            {"id": "1", "title": "King's Vale"},
            {"id": "2", "title": "Owls"},
            {"h": "1", "a": "0"},
            KICK_OFF,
        ],
    ],
    "shots": [
        [
            "id",
            "match_id",
            "player_id",
            "h_team",
            "a_team",
            "h_a",
            "xG",
            "result",
            "shotType",
        ],
        [1, 1, 7, "King's Vale", "Owls", "h", 0.125, "Goal", "Head"],
        [2, 1, 7, "King's Vale", "Owls", "a", 0.75, "SavedShot", "LeftFoot"],
    ],
    "players": [["id", "player_name", "position"], [7, "Ada", "F M"]],
    "team_stats": [
        ["team_name", "h_a", "date", "ppda"],
        [1, "h", KICK_OFF, {"att": 200, "def": 20}],
    ],
}


@pytest.mark.parametrize(
    "command",
    ["team-summary", "player-ranking", "match-shadow", "rolling-form", "situations"],
)
def test_report_fails_without_required_argument(command, small_data):
    with pytest.raises(SystemExit) as exc_info:
        main([command, small_data])
    assert exc_info.value.code == 2


def test_invalid_arguments_exit_with_message_and_write_nothing(
    spark, no_data, tmp_path
):
    error_cases = {
        "no warehouse or tables": ["team-summary", f"{tmp_path}/typo", "2023/24"],
        "no warehouse at": ["compact", f"{tmp_path}/typo"],
        "no matches file": ["clean", str(tmp_path), f"{tmp_path}/clean"],
        "no seasons_master": ["load", str(tmp_path), f"{tmp_path}/warehouse"],
        "holds plain tables": ["load", str(tmp_path), no_data],
        "it takes k, frame": ["run", "form_peaks", no_data, "--option", "top=5"],
    }
    for message, argv in error_cases.items():
        with pytest.raises(SystemExit, match=message):
            main(argv)
    assert not list(tmp_path.iterdir())


def test_check_fails_on_constraint_violation(spark, small_data, unruly_data):
    main(["check", small_data])
    with pytest.raises(SystemExit, match="shots.match_id breaks foreign_key"):
        main(["check", unruly_data])


def test_prints_all_rows_unless_row_limit_is_set(spark, no_data, tmp_path, capsys):
    (tmp_path / "many.sql").write_text("SELECT id FROM range(12000)")
    for options, row_count in (([], 12_000), (["--rows", "7"], 7)):
        main(["sql", no_data, str(tmp_path / "many.sql"), *options])
        assert capsys.readouterr().out.split() == [
            "id",
            "--",
            *map(str, range(row_count)),
        ]
