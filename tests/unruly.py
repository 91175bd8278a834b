"""Generate small, dirty test tables that satisfy only the unique key and NOT NULL constraints.

The data includes orphaned foreign keys, teams that play themselves, skewed keys, ties, out-of-range
values and deliberately malformed strings.
"""

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from goalmouth.analysis.reports import FEATURED_CLUB
from goalmouth.schema import TABLE_TYPES

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(6,4)": pa.decimal128(6, 4),
    "decimal(5,4)": pa.decimal128(5, 4),
}

_CLUBS = [
    *[FEATURED_CLUB] * 2,
    "King's Vale",
    'The "Owls"',
    "Twin",
    "Twin",
    "Saint\xa0Éloi",
    "None Such, True",
    "",
]
_LEAGUES = ["North", "South, East", "north"]
_SEASON_LABELS = ["2023_24", "2024_25", "2025_26", "2026_27"]
_NULL_MARKERS = [None, "", "None", "NA", "null", "nan"]
_INVALID_TIMESTAMPS = [
    "TBD",
    "2023-02-30 10:00:00",
    "2023-08-11T15:00:00",
    "2023-8-11 15:00:00",
    "2023-08-11 24:00:00",
]
_INVALID_BODIES = [None, "", "<html>busy</html>", "null", "7", '"text"']


def write_tables(folder, tables):
    """Write every table in `TABLE_TYPES` as Parquet, leaving those missing from `tables` empty."""
    for name, column_types in TABLE_TYPES.items():
        schema = pa.schema(
            [
                (column, _ARROW_TYPES[data_type])
                for column, data_type in column_types.items()
            ]
        )
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            f"{folder}/{name}.parquet",
        )
    return str(folder)


class _DirtyDataGenerator(random.Random):
    def mostly(self, default, *alternatives, share=0.15):
        return self.choice(alternatives or [None]) if self.random() < share else default

    def key(self, count):
        """Return a skewed key: 1 a third of the time, otherwise any of `count` keys or the orphan key `count + 1`."""
        return 1 if self.random() < 1 / 3 else self.randint(1, count + 1)

    def places(self, low, high):
        return Decimal(self.randint(int(low * 200), int(high * 200)) * 50) / 10000

    def kick_off(self):
        return datetime(2024, 3, 10, 2, 30) + timedelta(
            days=self.randrange(0, 150, 5), hours=self.choice([0, 12])
        )

    def time_text(self):
        return self.mostly(str(self.kick_off()), *_NULL_MARKERS, *_INVALID_TIMESTAMPS)

    def measure(self):
        return self.mostly(
            round(self.random(), 5),
            None,
            float("nan"),
            -0.05,
            125.0,
            0.00005,
            0.00015,
            1.00004,
        )

    def dict_text(self, **items):
        def add_noise(value):
            return self.mostly(self.mostly(str(value), value), None, "n/a", share=0.05)

        entries = [(key, add_noise(value)) for key, value in items.items()]
        entries += self.mostly([], [("seen", True), ("note", None)])
        text = repr(
            dict(
                self.sample(
                    entries, self.mostly(len(entries), len(entries) - 1, 0, share=0.08)
                )
            )
        )
        return self.mostly(
            text,
            *_NULL_MARKERS,
            text[:-1],
            text + " x",
            text + text,
            f"[{text}]",
            "gone",
            share=0.1,
        )

    def body(self, payload):
        text = json.dumps(payload)
        return self.mostly(
            text, *_INVALID_BODIES, text[:-1], text + "]", text + " x", share=0.2
        )

    def record(self, **fields):
        return {
            key: self.mostly(value, share=0.04)
            for key, value in fields.items()
            if self.random() > 0.04
        }


def _generate_warehouse_tables(rng):
    seasons = [
        (name, league)
        for name in ("2023/24", "2024/25", "2025/26")
        for league in _LEAGUES[:2]
    ]
    seasons += [("", "north"), ("2023/24", "North")]
    matches = [
        {
            "match_id": match_id,
            "season_id": rng.key(len(seasons)),
            "home_team_id": rng.key(len(_CLUBS)),
            "away_team_id": rng.key(len(_CLUBS)),
            "match_date": rng.mostly(rng.kick_off(), share=0.08),
            **{
                f"{side}_goals": rng.mostly(rng.randint(0, 3), share=0.05)
                for side in ("home", "away")
            },
            **{
                f"{side}_xg": rng.mostly(rng.places(-0.1, 3), share=0.05)
                for side in ("home", "away")
            },
            **{
                f"forecast_{outcome}": rng.mostly(rng.places(0, 0.05) * 10, share=0.05)
                for outcome in "wdl"
            },
        }
        for match_id in range(1, 161)
    ]

    def pick_match_and_team_ids():
        match_id = rng.key(len(matches) - 10)
        match = matches[match_id - 1]
        team_id = rng.mostly(
            rng.choice([match["home_team_id"], match["away_team_id"]]),
            rng.key(len(_CLUBS)),
        )
        return {"match_id": rng.mostly(match_id, 999, share=0.02), "team_id": team_id}

    shots = [
        {
            "shot_id": shot_id,
            **pick_match_and_team_ids(),
            "player_id": rng.key(14),
            "xg_value": rng.mostly(
                rng.places(0, 0.4),
                Decimal(0),
                Decimal(1),
                Decimal("1.5"),
                Decimal("-0.0001"),
            ),
            "is_goal": rng.random() < 0.3,
            "result": rng.mostly("Goal", None, "SavedShot", "x" * 21),
            "situation": rng.mostly(
                rng.choice(["OpenPlay", "Penalty"]), None, "penalty", "OpenPlay "
            ),
            "body_part": rng.mostly(rng.choice(["Head", "LeftFoot"]), None, "head", ""),
            "minute": rng.mostly(rng.randint(-1, 12)),
            **{
                f"{axis}_coord": rng.mostly(
                    rng.places(0, 1), None, Decimal(1), Decimal("-0.1")
                )
                for axis in "xy"
            },
            "player_assisted": rng.mostly(
                f"Player {rng.randint(1, 12)}", None, "", share=0.3
            ),
            "last_action": rng.mostly("Pass"),
        }
        for shot_id in rng.sample(range(1, 6000), 4000)
    ]
    team_stats = [
        {
            "stat_id": stat_id,
            **pick_match_and_team_ids(),
            "h_a": rng.mostly(rng.choice("ha"), "H", "home"),
            **{
                name: rng.mostly(rng.places(0, 3))
                for name in ("xg_for", "npxg_for", "npxg_against", "xpts")
            },
            **{
                name: rng.mostly(rng.randint(0, 2))
                for name in TABLE_TYPES["team_match_stats"]
                if "ppda" in name
            },
            **{name: rng.mostly(rng.randint(0, 3)) for name in ("deep", "scored")},
        }
        for stat_id in rng.sample(range(-50, 900), 250)
    ]
    return {
        "seasons": [
            {
                "season_id": season_id,
                "season_name": name,
                "league": league,
                "country": "Inland",
            }
            for season_id, (name, league) in enumerate(seasons, start=1)
        ],
        "teams": [
            {"team_id": team_id, "team_name": name}
            for team_id, name in enumerate(_CLUBS, start=1)
        ],
        "players": [
            {
                "player_id": n,
                "full_name": f"Player {n % 11}",
                "position": [None, "FW"][n % 2],
            }
            | {"nationality": "🏴" * 4 * n}
            for n in range(1, 15)
        ],
        "league_matches": matches,
        "shots": shots,
        "team_match_stats": team_stats,
    }


def _generate_raw_tables(rng):
    def make_rows(count, factory):
        row_numbers = rng.sample(range(-5, 5 * count), count)
        return [
            {
                "row_no": row_no,
                "league": rng.choice(_LEAGUES),
                "season_label": rng.choice(_SEASON_LABELS),
                **factory(),
            }
            for row_no in row_numbers
        ]

    def make_club():
        return rng.dict_text(
            id=rng.key(12), title=rng.choice([*_CLUBS, "New Town"]), short_title="ABC"
        )

    def make_match():
        return {
            "country": rng.choice(["Inland", "Outland"]),
            "id": 140 + rng.key(60),
            "isresult": rng.mostly(True, False, None),
            "datetime": rng.time_text(),
            "h": make_club(),
            "a": make_club(),
            "goals": rng.dict_text(h=rng.mostly(2, 1.5, 2**40), a=0),
            "xg": rng.dict_text(
                h=round(rng.random(), 6), a=rng.mostly(1, 250.5, 1e-05)
            ),
            "forecast": rng.dict_text(w=0.12345, d=0.5, l=rng.mostly(0.25, 12)),
        }

    def make_shot():
        return {
            "id": 5900 + rng.key(250),
            "match_id": rng.key(220),
            "player_id": rng.mostly(rng.key(30)),
            "player": rng.mostly(" Some One ", *_NULL_MARKERS),
            **{
                side: rng.mostly(rng.choice(_CLUBS), *_NULL_MARKERS, "New Town", "twin")
                for side in ("h_team", "a_team")
            },
            "h_a": rng.mostly(rng.choice("ha"), None, "H", "NA"),
            **{name: rng.measure() for name in ("xg", "x", "y")},
            "result": rng.mostly(
                rng.choice(["Goal", "SavedShot", "OwnGoal"]),
                *_NULL_MARKERS,
                "goal",
                "é" * 21,
            ),
            "situation": rng.mostly(
                "OpenPlay", *_NULL_MARKERS, "OpenPlay ", 'a "b",\nc'
            ),
            "shottype": rng.mostly("Head", *_NULL_MARKERS, "🦶" * 20),
            **{
                name: rng.mostly(rng.randint(0, 9))
                for name in ("minute", "h_goals", "a_goals", "season")
            },
            "date": rng.time_text(),
            "player_assisted": rng.mostly("Player 1", *_NULL_MARKERS, "x" * 101),
            "lastaction": rng.mostly("Pass", *_NULL_MARKERS, "back\\slash\\"),
        }

    def make_player():
        return {
            "id": 6 + rng.key(20),
            "player_name": rng.mostly(
                f"Name {rng.randint(1, 99)}", *_NULL_MARKERS, " None"
            ),
            "position": rng.choice(
                [*_NULL_MARKERS, "gk", "\xa0D M S", "\tf m\n", "S", "G", "m", " "]
            ),
            "team_title": rng.choice(
                [*_NULL_MARKERS, "One", "One, Two\xa0", "One,", " Three\t", "a,None"]
            ),
            **{name: rng.mostly(3) for name in ("games", "goals")},
            **{
                name: rng.measure()
                for name in ("xg", "xa", "npxg", "xgchain", "xgbuildup")
            },
        }

    def make_team_stats():
        return {
            "team_name": rng.mostly(
                str(rng.key(12)),
                *_NULL_MARKERS,
                " 2\t",
                "\xa03",
                "2b",
                "1.0",
                "Twin",
                "9" * 30,
            ),
            "h_a": rng.mostly(rng.choice("ha"), None, "H"),
            "date": rng.time_text(),
            **{
                name: rng.measure()
                for name in ("xg", "xga", "npxg", "npxga", "npxgd", "xpts")
            },
            **{
                name: rng.mostly(1)
                for name in ("season", "deep", "deep_allowed", "scored", "missed")
            },
            "result": rng.mostly("w", *_NULL_MARKERS),
            **{
                name: rng.dict_text(att=rng.mostly(210, 2.5), **{"def": 20})
                for name in ("ppda", "ppda_allowed")
            },
        }

    return {
        "raw_matches": make_rows(150, make_match),
        "raw_shots": make_rows(600, make_shot),
        "raw_players": make_rows(120, make_player),
        "raw_team_stats": make_rows(250, make_team_stats),
    }


def _generate_feed_tables(rng):
    def make_numeric_str():
        return rng.mostly(str(rng.randint(0, 90)), "1.5", "", "many", "NaN")

    def make_match():
        clubs = {
            side: rng.record(
                id=make_numeric_str(), title=rng.choice(_CLUBS), short_title="ABC"
            )
            for side in "ha"
        }
        scores = {
            name: rng.record(h=make_numeric_str(), a=make_numeric_str())
            for name in ("goals", "xG")
        }
        forecast = rng.record(w="0.5", d="0.25", l=make_numeric_str())
        metadata = {
            "id": rng.mostly(str(rng.randint(1, 30)), "x7"),
            "isResult": rng.mostly(True, False),
        }
        return rng.record(
            **metadata,
            datetime=rng.time_text(),
            **clubs,
            **scores,
            forecast=forecast,
            extra=[1, {}],
        )

    def make_player():
        stats = {
            name: make_numeric_str()
            for name in (
                "id",
                "games",
                "goals",
                "xG",
                "xA",
                "npxG",
                "xGChain",
                "xGBuildup",
            )
        }
        return rng.record(
            player_name="Zoë \\ 🏴",
            position=rng.mostly("F M", ""),
            team_title="A,B",
            **stats,
        )

    def make_history_entry():
        stats = {
            name: rng.random()
            for name in ("xG", "xGA", "npxG", "npxGA", "npxGD", "xpts")
        }
        counts = {
            name: rng.randint(0, 9)
            for name in ("deep", "deep_allowed", "scored", "missed")
        }
        pressing = {
            name: rng.record(att=200, **{"def": 20})
            for name in ("ppda", "ppda_allowed")
        }
        return rng.record(
            h_a="h", date=rng.time_text(), result="w", **stats, **counts, **pressing
        )

    def make_shot():
        numeric_fields = {
            name: make_numeric_str()
            for name in ("id", "minute", "X", "Y", "xG", "player_id")
        }
        text_fields = {
            "result": rng.choice(["Goal", "OwnGoal", ""]),
            "situation": "OpenPlay",
            "shotType": "Head",
        }
        return rng.record(
            **numeric_fields,
            **text_fields,
            lastAction="None",
            player="P",
            player_assisted="Q",
            h_team="short",
        )

    def make_records(factory):
        records = [factory() for _ in range(rng.randint(0, 5))]
        return records + records[: rng.mostly(0, 1)]

    payload_factories = {
        "matches": lambda: make_records(make_match),
        "players": lambda: make_records(make_player),
        "teams": lambda: {
            str(team): rng.record(
                id=str(team), title="T", history=make_records(make_history_entry)
            )
            for team in range(3)
        },
    }
    leagues = [
        {
            "league": league,
            "country": "Inland",
            "season": season,
            "dataset": dataset,
            "body": rng.body(factory()),
        }
        for league in _LEAGUES
        for season in (1999, 2023, 2024)
        for dataset, factory in payload_factories.items()
    ]
    leagues.append(leagues[0] | {"season": 2008, "body": json.dumps(make_match())})
    shots = [
        {
            "match_id": str(match_id),
            "body": rng.body(
                rng.record(h=make_records(make_shot), a=make_records(make_shot))
            ),
        }
        for match_id in [*range(4, 34), "x7"]
    ]
    return {
        "feed_leagues": leagues + rng.sample(leagues, 8),
        "feed_shots": shots + rng.sample(shots, 8),
    }


def generate_dirty_tables(seed=1):
    rng = _DirtyDataGenerator(seed)
    return {
        **_generate_warehouse_tables(rng),
        **_generate_raw_tables(rng),
        **_generate_feed_tables(rng),
    }
