"""Small test tables covering edge cases and common data quality problems.

All data is synthetic, and the malformed lines are intentional. Keys are skewed: one user and one
business each account for a third of the rows. There are also duplicates, nulls and adversarial ids.
"""

from __future__ import annotations

import json
import math
import random
from datetime import datetime, timedelta

from starcast.sources.schemas import BUSINESS_RECORD, INTEGER, USER_RECORD

EDGE_CASE_IDS = [
    "",
    " x",
    "x ",
    "X",
    'a"b',
    '"quoted"',
    "a,b",
    "two\nlines",
    "#1",
    "é",
    "😀",
    "￮",
]
USER_IDS = [f"u{n}" for n in range(60)] + EDGE_CASE_IDS + ["None", None]
BUSINESS_IDS = [f"b{n}" for n in range(150)] + EDGE_CASE_IDS + [None]
STARS = [1.0, 2.0, 3.0, 4.0, 5.0] * 5 + [3.5, 4.25, 0.0, 5.5, math.nan, math.inf, None]
TEXTS = [
    "",
    "AZ",
    "ZA",
    "az",
    " AZ",
    "Montréal",
    "Montréal",
    "東京",
    "😀",
    "a\nb",
    None,
]
FLAGS = ["True", "False", "True", "False", "true", " True", "None", "", None]
ATTRIBUTES = {
    "GoodForKids": FLAGS,
    "goodforkids": FLAGS,
    "RestaurantsGoodForGroups": FLAGS,
    "RestaurantsDelivery": FLAGS,
    "RestaurantsTakeOut": FLAGS,
    "RestaurantsPriceRange2": ["1", "4", "2.5", "2.", "-1", "1e1", "2\n", "$$", None],
}
DAYS = ["Monday", "monday", "Wednesday", "Friday", "Saturday", "Sunday", "Holiday"]
DATES = [
    "2015-09-28",
    "2015-9",
    "2015",
    "",
    "2015-",
    "2015/09/28",
    "2015-09-28\n",
    "٢٠١٥",
    None,
]
AVERAGES = [0.0, 1.0, 2.5, 3.0, 3.71, 4.5, 5.0, 6.0, math.nan, -math.inf, None]


def _random_rating(rng: random.Random) -> tuple:
    user_id = "hot user" if rng.random() < 1 / 3 else rng.choice(USER_IDS)
    business_id = "hot business" if rng.random() < 1 / 3 else rng.choice(BUSINESS_IDS)
    return user_id, business_id, rng.choice(STARS)


def _random_counts(rng: random.Random, schema) -> dict:
    values = [0, 0, 1, 7, 300, -2, None]
    return {
        field.name: rng.choice(values) for field in schema if field.dataType == INTEGER
    }


def _random_user(rng: random.Random) -> dict:
    friend_ids = rng.choices([*USER_IDS[:-1], "hot user"], k=rng.randrange(40))
    friends = rng.choice([", ", ","]).join(friend_ids)
    return {
        **_random_counts(rng, USER_RECORD),
        "user_id": _random_rating(rng)[0],
        "compliment_list": 7,
        "compliment_cute": None,
        "average_stars": rng.choice(AVERAGES),
        "friends": rng.choice([friends, friends + ",", "None", None]),
        "elite": rng.choice(["2016, 2017", "None", "", ",", None]),
        "member_since": rng.choice(DATES),
    }


def _random_business(rng: random.Random) -> dict:
    attributes = {
        key: rng.choice(ATTRIBUTES[key]) for key in ATTRIBUTES if rng.random() < 0.7
    }
    hours = {
        day: rng.choice(["9:0-17:0", None])
        for day in rng.sample(DAYS, rng.randrange(6))
    }
    return {
        **_random_counts(rng, BUSINESS_RECORD),
        **{
            field: rng.choice(TEXTS)
            for field in ("neighborhood", "city", "state", "address")
        },
        "business_id": _random_rating(rng)[1],
        "stars": rng.choice(AVERAGES),
        "latitude": rng.choice([0.0, rng.uniform(30, 50), None]),
        "longitude": rng.uniform(-120, -70),
        "attributes": rng.choice([attributes, attributes, attributes, {}, None]),
        "categories": rng.choice(
            ["Bars, Cafés", "Bars,Bars, bars", " , Tea\t,", "", None]
        ),
        "hours": rng.choice([hours, hours, None]),
    }


def _random_csv_lines(rng: random.Random, count: int) -> list[str]:
    header = "user_id,business_id,stars"
    lines = [header]
    for _ in range(count):
        user_id, business_id, stars = (
            str(value).replace("\n", " ") for value in _random_rating(rng)
        )
        line = f"{user_id},{business_id},{stars}"
        edge_cases = [
            header,
            "",
            "  ",
            "\t",
            user_id,
            f"{user_id},{business_id}",
            f"{line},extra,,",
            f"{line} ",
        ]
        lines.append(line if rng.random() < 0.8 else rng.choice(edge_cases))
    return lines


def _random_json_line(rng: random.Random, record: dict) -> str:
    payload = {
        name: value
        for name, value in record.items()
        if rng.random() < 0.95
        and not (isinstance(value, float) and not math.isfinite(value))
    }
    if rng.random() < 0.2:
        payload[rng.choice(list(record))] = rng.choice(
            ["7", 1.5, True, [1, "a"], {"k": 1}]
        )
    line = json.dumps(payload, ensure_ascii=rng.random() < 0.5)
    edge_cases = ["", " ", line[:-1], line + "x", line + line, f"[{line}]", "null", "7"]
    return line if rng.random() < 0.85 else rng.choice(edge_cases)


def _random_feed(rng: random.Random) -> list[tuple]:
    rows = []
    for rating_id in range(200):
        received_at = datetime(2024, 3, 9) + timedelta(minutes=30 * rating_id)
        delay = timedelta(seconds=rng.choice([-60, 5, 86_400, 86_401, 1_000_000]))
        rows.append(
            (
                rating_id,
                *_random_rating(rng),
                rng.choice([received_at - delay] * 5 + [None]),
                received_at,
            )
        )
    return rows + rng.choices(rows, k=30) + [rows[0]] * 100


def _number_and_shuffle(rng: random.Random, rows: list) -> list:
    """Assign non-contiguous line numbers above the 32-bit range, then shuffle the rows."""
    line_numbers = [2**33 + 7 * index for index in range(len(rows))]
    numbered_rows = [
        {"line_no": line_no, **row} if isinstance(row, dict) else (line_no, *row)
        for line_no, row in zip(line_numbers, rows)
    ]
    return rng.sample(numbered_rows, len(numbered_rows))


def generate_edge_case_tables(seed: int = 7) -> dict[str, list]:
    """Generate rows for all nine input tables."""
    rng = random.Random(seed)
    similar_user_ratings = [
        (f"twin{user}", f"b{n}", 4.0) for user in range(4) for n in range(user + 3)
    ]
    tables = {
        "ratings": [_random_rating(rng) for _ in range(600)] + similar_user_ratings,
        "holdout_pairs": [_random_rating(rng) for _ in range(300)],
        "user_profiles": [_random_user(rng) for _ in range(120)],
        "business_profiles": [_random_business(rng) for _ in range(300)],
        "rating_lines": [(line,) for line in _random_csv_lines(rng, 400)],
        "pair_lines": [(line,) for line in _random_csv_lines(rng, 150)],
        "user_lines": [
            (_random_json_line(rng, _random_user(rng)),) for _ in range(150)
        ],
        "business_lines": [
            (_random_json_line(rng, _random_business(rng)),) for _ in range(250)
        ],
    }
    shuffled_tables = {
        name: _number_and_shuffle(rng, rows) for name, rows in tables.items()
    }
    return {**shuffled_tables, "rating_feed": _random_feed(rng)}
