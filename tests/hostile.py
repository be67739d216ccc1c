"""Synthetic adversarial input tables that cover malformed values, ties and boundary cases in a few thousand rows."""

from __future__ import annotations

import json
import random
from datetime import timedelta

from shoptrail.schemas import (
    ACTIONS,
    AD_LOG,
    BLACKLIST,
    AD_COUNTER_CARRYOVER,
    CITIES,
    PRODUCTS,
    TASKS,
    USERS,
)
from tests.builders import action, time_at, line, records

_GAP_SECONDS = [
    0,
    0,
    0,
    1,
    1,
    2,
    29,
    30,
    31,
    59,
    60,
    61,
    120,
    121,
    1799,
    1800,
    1801,
    3600,
    86400,
    86401,
]
_INVALID_TIMESTAMPS = [
    None,
    "",
    "2024-02-30 10:00:00",
    "0000-00-00 00:00:00",
    "2024-03-01 24:00:00",
    "2024-03-01 10:00:60",
    "2024-03-01T10:00:00",
    "2024-03-01 10:00",
    "2024-3-1 10:00:00",
    " 2024-03-01 10:00:00",
    "2024-03-01 10:00:00\n",
    "2024-03-01 10:00:00.5",
]
_EDGE_CASE_DATES = [
    None,
    "",
    "2024/03/01",
    "2024-02-30",
    "2024-03-1",
    "2024-03-01 ",
    "1999-12-31",
    "2075-01-01",
    "x",
]
_KEYWORDS = [
    "tent",
    "Tent",
    " TENT\t",
    "tent  peg",
    "Ägg",
    "ägg",
    "帐篷",
    "　",
    " ",
    "",
    "a\nb",
    "😀",
    "～",
]
_ID_LIST_ENTRIES = [
    "1",
    "1",
    "2",
    "2",
    "3",
    "4",
    "9",
    "10",
    "11",
    "99",
    "",
    " 2",
    "02",
    "null",
    "-1",
    " ",
]
_AREA_CITY_PAIRS = [
    ("north", "alby"),
    ("north", "new_town"),
    ("south", "alby"),
    ("𠮷", "𠮷"),
    ("～", "a\tb"),
]
_CLICK_USER_IDS = ["1", "2", "3", "4", "007", "7", "null", "guest_1"]
_AD_IDS = ["1", "2", "9", "10", "a_b", 'q"\\', "😀", "～"]
_MALFORMED_LINES = [
    None,
    "",
    " \t ",
    "　",
    "heartbeat",
    "1 north alby 1",
    "1 north alby 1 ",
    "1 north  alby 1 1",
    " 1 north alby 1 1",
    "1\tnorth\talby\t1\t1",
    "-1 north alby 1 1",
    "1.5 north alby 1 1",
    "１ north alby 1 1",
    "12345678901234 north alby 1 1",
]
_EDGE_CASE_CLICKS = [
    "0 north alby 1 1",
    "0042 north alby 1 1",
    "42 north alby 1 1 x",
    "42 north alby 1 1\n",
    "42 a\rb c d e",
]
_EDGE_CASE_COUNTER_KEYS = [
    "probe",
    "2024-03-01__1",
    "2024-03-01_1_",
    "2024-03-01_a__1",
    "2024-03-01_a___1",
    "24-3-1_1_1_1",
]
_CITIES = [
    (1, "alby", "north"),
    (2, "new_town", "north"),
    (3, "alby", "south"),
    (4, "far", None),
    (5, None, "south"),
]


def _random_id_list(rng: random.Random) -> str | None:
    return (
        None
        if rng.random() < 0.05
        else ",".join(rng.choices(_ID_LIST_ENTRIES, k=rng.randint(1, 6)))
    )


def _random_action(
    rng: random.Random, session_id: str, user_id: int, second: int, page_id: int
) -> dict:
    fields = {
        "user_id": user_id if rng.random() < 0.97 else 2,
        "city_id": rng.randint(0, 5),
    }
    if rng.random() < 0.5:
        fields["click_category_id"] = rng.choice([*range(1, 13), None, 0, -2])
        fields["click_product_id"] = rng.choice([*range(1, 13), None, -1])
    for prefix in ("order", "pay"):
        if rng.random() < 0.3:
            fields |= {
                f"{prefix}_category_ids": _random_id_list(rng),
                f"{prefix}_product_ids": _random_id_list(rng),
            }
    if rng.random() < 0.25:
        fields["search_keyword"] = rng.choice(_KEYWORDS)
    if rng.random() < 0.05:
        fields["action_time"] = rng.choice(_INVALID_TIMESTAMPS)
    if rng.random() < 0.15:
        fields["date"] = rng.choice(
            [
                *_EDGE_CASE_DATES,
                *[f"{time_at(second) + timedelta(days=2):%Y-%m-%d}"] * 9,
            ]
        )
    return action(
        session_id if rng.random() < 0.98 else None, second, page_id, **fields
    )


def _generate_actions(rng: random.Random) -> list[dict]:
    rows = []
    for session_id in [
        "",
        " ",
        "s_1",
        "S_1",
        "😀",
        "～",
        "crawler",
        "robot",
        *map(str, range(70)),
    ]:
        user_id = rng.randint(1, 8)
        page_id = rng.randint(0, 3)
        second = rng.choice([0, 0, 0, -25, -12, 9, 13, 15]) * 86400 + rng.choice(
            [0, -30, 3570, 50370]
        )
        for _ in range(
            {"crawler": 400, "robot": 150}.get(session_id, rng.randint(1, 30))
        ):
            second += rng.choice(
                _GAP_SECONDS[:6] if session_id == "robot" else _GAP_SECONDS
            )
            page_id = (
                page_id % 7 + 1
                if rng.random() < 0.7
                else rng.choice([*range(1, 12), -1])
            )
            rows += [
                _random_action(rng, session_id, user_id, second, page_id)
            ] * rng.choice([1] * 12 + [2, 3, 6])
    rows += [action("island", 0, 40), action("island", 5, 41), action("alone", 0, 42)]
    rng.shuffle(rows)
    return rows


def _generate_ad_log(rng: random.Random) -> list[dict]:
    arrivals = [
        (rng.randrange(90000), text)
        for text in (*_MALFORMED_LINES, *_EDGE_CASE_CLICKS) * 2
    ]

    def add_click(second: float, user_id: str, ad_id: str) -> None:
        text = line(second, user_id, ad_id, *rng.choice(_AREA_CITY_PAIRS)) + rng.choice(
            ["", "", "", " ", " extra fields"]
        )
        for _ in range(rng.choice([1] * 15 + [2, 3])):
            arrivals.append(
                (
                    second
                    + rng.choice([0, 0, 0, 0, 0.0005, 2, -3, 60, 60.001, 600, 130000]),
                    text,
                )
            )

    for user_id in _CLICK_USER_IDS:
        second = 0.0
        for _ in range(60):
            second += rng.choice(_GAP_SECONDS)
            add_click(
                second + rng.choice([0, 0, 0.001, -0.001]), user_id, rng.choice(_AD_IDS)
            )
    bursts = [
        ("bot_1", "1", 0, 130),
        ("bot_2", "1", 100, 30),
        ("bot_2", "2", 4000, 125),
        ("3", "2", 4100, 25),
    ]
    bursts += [
        ("4", "9", 50300, 190),
        ("7", "9", 50400, 115),
        ("bot_1", "10", 90000, 40),
        ("bot_3", "a_b", 9000, 60),
    ]
    for user_id, ad_id, second, num_clicks in bursts:
        for _ in range(num_clicks):
            second += rng.choice([0, 0.2, 0.5, 1, 1, 1] * 5 + [30, 30.001])
            add_click(second, user_id, ad_id)
    rng.shuffle(arrivals)
    return records(arrivals)


def _generate_tasks() -> list[dict]:
    params = [
        {
            "startDate": "2024-03-01",
            "endDate": "2024-03-02",
            "targetPageFlow": "1,2,3,4,5,6,7",
        },
        {
            "startDate": "2024-03-03",
            "endDate": "2024-03-03",
            "targetPageFlow": "2,3,2,3,3,4",
        },
        {"startDate": "", "endDate": " \t", "targetPageFlow": "1,2,01,02,2"},
        {"startDate": None, "endDate": "2024-03-01", "targetPageFlow": "1, 2,3,4,"},
        {"startDate": "2024-03", "targetPageFlow": "7,1,cart,3,1234567890123456789"},
        {"startDate": "2024-03-09", "endDate": "2024-02-01", "targetPageFlow": "1,2"},
        {"startDate": "1", "endDate": "z", "targetPageFlow": "5"},
        {"startDate": "2070", "endDate": "　", "targetPageFlow": "1,1,2,2"},
        {"nested": {"startDate": "2030"}, "STARTDATE": "2030", "endDate": 2025},
        {},
    ]
    invalid = [
        None,
        "",
        "null",
        "7",
        '"text"',
        "[]",
        "[{}]",
        '{"startDate": "2024',
        "{} {}",
        "{},{}",
        "{}]",
        "{'a': 1}",
    ]
    return [
        {"task_no": task_no, "params": text}
        for task_no, text in enumerate([*map(json.dumps, params), *invalid])
    ]


def _generate_carryover() -> list[dict]:
    user_keys = {
        "2024-03-01_a_b_bot_3": 70,
        "2024-03-01_1_1": 99,
        "2024-03-01_2_2": 500,
        "2024-03-01_1_bot_1": -20,
    }
    city_keys = {
        "2024-03-01_north_new_town_1": 4,
        "2024-03-01_north_alby_1": 2,
        "2024-99-99_x_y_z": 0,
    }
    edge_cases = dict.fromkeys(_EDGE_CASE_COUNTER_KEYS, 1)
    stores = {
        "date:ads:user:click": user_keys | edge_cases,
        "date:area:city:ads": city_keys | edge_cases,
        "other": user_keys,
    }
    return [
        {"counter_key": key, "store_name": store, "balance": balance}
        for store, counters in stores.items()
        for key, balance in counters.items()
    ]


def generate_adversarial_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate the rows of every input table, keyed by table name."""
    rng = random.Random(seed)
    profiles = zip(
        [None, -1, 0, 9, 10, 35, 124],
        ["F", "f", None, "unknown", "", "M ", "F"],
        [None, "", *"abca", " a"],
    )
    return {
        ACTIONS: _generate_actions(rng),
        AD_LOG: _generate_ad_log(rng),
        USERS: [
            {
                "user_id": user_id,
                "age": age,
                "gender": gender,
                "professional": profession,
            }
            for user_id, (age, gender, profession) in zip(
                [1, 2, 3, 4, 5, 7, 50], profiles
            )
        ],
        PRODUCTS: [
            {"product_id": i, "product_name": f"p{i}" if i % 3 else None}
            for i in range(-1, 11)
        ],
        CITIES: [dict(zip(("city_id", "city_name", "area"), city)) for city in _CITIES],
        TASKS: _generate_tasks(),
        BLACKLIST: [
            {"user_id": user_id} for user_id in ("4", "007", " 2", "3", "gone")
        ],
        AD_COUNTER_CARRYOVER: _generate_carryover(),
    }
