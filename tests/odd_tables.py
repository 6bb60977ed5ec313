"""Small input tables of edge-case values. All data is synthetic, and the malformed
JSON, dates and paths are intentional."""

import json
from datetime import datetime, timedelta, timezone
from itertools import count
from math import inf, nan
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

START = datetime(2024, 1, 31, 22, 30, tzinfo=timezone.utc)

NAMES = [
    "Ox",
    "Ox",
    "Ox ★ ",
    "O'x, é",
    "e\u0301 ½",
    "?!",
    "",
    " Lead",
    "塔🃏",
    "a/b",
    "___",
    None,
]
TYPE_LINES = [
    "Fabled Unit — Elf",
    "Unit-Elf",
    "Proxy Relic Relic",
    "",
    " ",
    "—",
    "Unit — Sea King Foo Crab King",
    "Unit – Sea King Crab Sea King",
    "Unit — King Crab Egg",
    "Unit — Sea Sea King",
    "Unit — Elf Elf // Terrain Unit — Elf Marsh Marsh",
    "Terrain — Salt-Marsh",
    "\xa0Unit  Relic\xa0— Elf\u3000Foo\tFoo\nKing",
    "Unit /// Relic // // Elf — Unit",
    "unit Foo — Sea // King",
    None,
]
URLS = [
    "https://img.example/a.jpg?1",
    "https://img.example/b.png",
    "https://img.example/none",
    "https://img.example/c.tar.gz?v=1.5",
    "https://img.example/d.jpg?next=/x",
    "https://img.example/e.",
    "",
    None,
]
TEXTS = [
    "one two",
    "",
    " ",
    "a\xa0b\u3000c\n",
    'say "hi",\r\nthen\\',
    "\r",
    "NA",
    "#x",
    "é🃏",
    None,
]
DATES = ["2019-05-03"] * 3 + ["0007", "20199", "201", "+201", "٢٠١٩", "", None]
RARITIES = [
    "common",
    "common",
    "uncommon",
    "rare",
    "mythic",
    "bonus",
    "Rare",
    " rare",
    "",
    None,
]
PATHS = [
    "cards/Ox/s_1.jpg",
    "cards/Ox/s_1.png",
    "cards/Ox/unknown_set_unknown_number.jpg",
    "cards/Ox/s_1_face2.jpg",
    "cards/Ox/s_1_Ox.jpg",
    "cards/Ox/s_1_.jpg",
    "cards/Ox ★/s_1.jpg",
    "cards/Ox é/s_1.jpg",
    "cards/e ½/s_1.jpg",
    "cards/s_1.jpg",
    "cards/s_1",
    "cards/ox/s_1.jpg",
    "cards/Ox/s_1.jpg.tmp",
]
PAYLOADS = [
    None,
    "",
    " ",
    "[]",
    "[{}]",
    "null",
    "{}",
    " \n{ } ",
    "{} {}",
    "{},{}",
    "{}]",
    "{}x",
    '{"name": "cut',
    "{'name': 'single'}",
    "<html>busy</html>",
    '"{}"',
    '{"Name": "case", "name": 5, "cmc": "3", "colors": "B", "set": ["s"], "card_faces": {}}',
    '{"name": "\\u00e9\\n\\"\\ud83c\\udccf", "cmc": 2.5E1, "colors": [], "card_faces": [1, null]}',
    '{"name": {"a": 1}, "cmc": true, "colors": ["B", 1], "image_uris": {"normal": 7}}',
    '{"name": "", "cmc": 12345678901234567890, "colors": ["B", null], "image_uris": ["x"]}',
    '{"rarity": null, "cmc": 0.1, "more": {"name": "in"}, "image_uris": {"normal": "u", "a": 1}}',
]
SHEETS = {
    1: [
        ["name", "n", "x", "fixed", "near"],
        ["a", "3", ".5", "7", "1"],
        ["a", "3.0", "0.5", "7", "1"],
        ["a", "3", ".5", "7", "1.0"],
        ["b", "+4", "2.5E1", "7", "12d", "extra", "cells"],
        ["c", "-0", "3.", "7", " 1"],
        ["c", "0", "3", "7", " 1"],
        ["gap", "900", "", "7", "NaN"],
        ["short", "-900"],
        [],
        [None, "1", "1", "7", "1e999"],
        ["big", "9223372036854775808", "1", "7", "1\n"],
        ["name", "1", "1", "7", "٣"],
    ],
    2: [["only", "header"]],
    3: [["a", "a", None, ""], ["1", "", "x", "2"], ["2", None, "y", "3"]],
    4: [[], ["beyond", "the header"]],
    5: [["t"], ["t"], ["t"], ["T"]],
}


def write_rows(path, table_name, rows, like):
    """Write dict rows to Parquet using the schema of ``table_name`` in the ``like`` directory."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, pq.read_schema(f"{like}/{table_name}.parquet")), path
    )


def generate_tables(like):
    rng = Random(7)
    return {
        "card_records": [make_card_record(rng, card_id) for card_id in range(-3, 600)],
        "card_feed": make_card_feed(rng),
        "catalog_responses": catalog_responses(),
        "bulk_manifests": make_manifests(rng),
        "image_files": [
            {"path": path, "size_bytes": size, "modified_at": START}
            for size, path in enumerate(PATHS)
        ],
        "image_fetches": make_fetches(rng),
        "image_bodies": [],
        "image_responses": [],
        "card_metadata": metadata(rng),
        "card_features": features(
            rng, pq.read_schema(f"{like}/card_features.parquet").names
        ),
        "sheet_rows": sheet_rows(rng),
        "prediction_log": predictions(rng),
        "monitor_runs": runs(),
    }


def make_card_record(rng, card_id):
    choice = rng.choice

    def make_image_uris():
        sizes = rng.sample(["small", "normal", "large", "png"], rng.randint(0, 3))
        return choice([None, [(size, choice(URLS)) for size in sizes]])

    faces = [
        {"name": choice(NAMES), "image_uris": make_image_uris()} for _ in range(3)
    ] + [None]
    return {
        "card_id": card_id,
        "name": choice(NAMES),
        "lang": choice(["en"] * 12 + ["EN", "en ", "", None]),
        "layout": choice(["normal"] * 4 + ["art_series", "Art_series", "", None]),
        "set_code": choice(["s"] * 6 + ["unknown_set", "", None]),
        "collector_number": choice(["1"] * 8 + ["1★", "", None]),
        "released_at": choice(DATES),
        "type_line": choice(TYPE_LINES),
        "oracle_text": choice(TEXTS),
        "cmc": choice([0.0, 0.1, 3.0, 20.0, 20.5, 1e300, inf, -inf, nan, None]),
        "colors": choice([[], ["B"], ["W", "B", "B"], [None, "G"], [None], [""], None]),
        "color_identity": choice([[], ["U", None], None]),
        "rarity": choice(RARITIES),
        "image_uris": make_image_uris(),
        "card_faces": choice([None] + [rng.sample(faces, n) for n in (0, 2, 3, 4)]),
    }


def random_timestamp(rng):
    return START + timedelta(
        minutes=30 * rng.randint(0, 6), days=rng.choice([0, 0, -20])
    )


def with_duplicate_deliveries(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 4)
    rng.shuffle(rows)
    return rows


def make_card_feed(rng):
    def make_valid_payload():
        fields = {
            "name": rng.choice(NAMES),
            "set": "s",
            "cmc": 3,
            "colors": ["B"],
            "lang": "en",
        }
        return json.dumps(fields | {"oracle_text": rng.choice(TEXTS)})

    rows = [
        {
            "feed_id": feed_id,
            "card_id": rng.randint(580, 620),
            "updated_at": random_timestamp(rng) if rng.random() < 0.9 else None,
            "payload": payload,
        }
        for feed_id, payload in enumerate(
            PAYLOADS * 4 + [make_valid_payload() for _ in range(40)]
        )
    ]
    return with_duplicate_deliveries(rng, rows)


def catalog_responses():
    responses = [
        ("supertypes", 200, ["Fabled", "Proxy", None]),
        ("types", 200, ["Unit", None, "Relic", "Proxy", "Terrain", "Unit"]),
        (
            "unit-types",
            200,
            ["Sea King", "King Crab", "King Crab Egg", "King", "Crab", "Elf"],
        ),
        ("terrain-types", 200, ["Marsh", "Salt-Marsh", 'é"\\', "", " Foo"]),
        ("spell-types", 200, ["Elf", "Trap"]),
        ("relic-types", 503, ["Foo"]),
        ("siege-types", None, ["Foo"]),
        ("charm-types", 200, None),
        ("wanderer-types", 200, []),
    ]
    return [
        dict(zip(("endpoint", "status", "entries"), response)) for response in responses
    ]


def make_manifests(rng):
    entries = [
        {"type": bulk_type, "download_uri": uri}
        for bulk_type in ("default_cards", "Default_cards", None)
        for uri in ("https://dump.example/1", " ", "", None)
    ] + [None]
    entry_lists = [None, []] + [rng.sample(entries, 3) for _ in range(30)]
    return [
        {"manifest_id": i, "fetched_at": START, "entries": e}
        for i, e in enumerate(entry_lists)
    ]


def make_fetches(rng):
    rows = [
        {
            "fetch_id": fetch_id,
            "url": URLS[fetch_id % 4],
            "fetched_at": random_timestamp(rng),
            "status": rng.choice([404, None] + [200] * (fetch_id % 2)),
            "size_bytes": rng.choice([0, 5, None]),
        }
        for fetch_id in range(60)
    ]
    return with_duplicate_deliveries(rng, rows)


def metadata(rng):
    choice = rng.choice
    paths = [
        *PATHS[:4],
        f"{PATHS[0]};{PATHS[4]}",
        f";{PATHS[5]}",
        "cards\\s_1",
        "gone",
        "",
        None,
    ]
    rows = [
        {
            "image_paths": choice(paths),
            "cmc": choice(
                [0.0, -0.0, -1.5, 0.1, 4.1, 7.0, 20.0, 20.5, 1e9, inf, -inf, nan, None]
            ),
            "collector_number": choice(["0012", "null", " NA", "n/a", *TEXTS]),
            "num_colors": choice([0, 1, None]),
            "colors": choice(["B", "b", "W,B,B", "B,", ",", "identity_B", "", None]),
            "year": choice([1999, 2019, 2019, 2020, 2024, None]),
            "num_types": 1,
            "text_length": choice([0, 12, 2000, None]),
            "color_identity": choice(["B", "U, B", "", None]),
            "rarity": choice(RARITIES),
            "supertypes": choice(["Fabled", "a.b", "`q`", "it's", "${x}", "", None]),
            "types": choice(["Unit", "unit", "Relic,Unit", "", None]),
            "subtypes": choice(
                ["Elf", "King,Elf,Elf", "elf, Elf,,", "Ａ,🃏,é", "None", "", None]
            ),
        }
        for _ in range(300)
    ]
    rows.append(rows[0] | {"year": 2024, "types": "Rift,Unit,Rift", "colors": "X"})
    rows += [
        rows[1],
        rows[2] | {"cmc": nan, "types": ""},
        rows[2] | {"cmc": None, "types": None},
    ]
    return [row | {"row_id": 3 * i - 10} for i, row in enumerate(rows)]


def features(rng, columns):
    choice = rng.choice
    rows = []
    for row_id in range(240):
        label = choice([0, 0, 1, 2, 2, None]) if row_id else 5
        is_black = choice([0, 1])
        values = {
            "cmc": choice([0.1, 1.1, 2.0, 4.1, 4.1, 19.5]),
            "collector_number": choice(["1", "e\u0301🃏", 'a\r\n"b"', "", None]),
            "num_colors": choice([1] * 9 + [0, 3]),
            "year": choice([2001, 2019, 2020]),
            "num_types": 1,
            "text_length": choice(
                [None, 2000] + [10 * (label or 0) + i for i in range(9)]
            ),
            "subtypes": choice(["", None]),
            "image_path": "same",
            "color_b": is_black,
            "color_identity_b": is_black if row_id % 9 else 1 - is_black,
            "color_w": 1 - is_black,
            "type_unit": 1,
            "type_maze": int(label is None),
            "type_omen": int(row_id == 7),
            "rarity_numeric": label,
        }
        values["num_supertypes"] = 2 * (values["year"] == 2020)
        rows.append(dict.fromkeys(columns, 0) | values | {"row_id": row_id})
    return rows


def sheet_rows(rng):
    row_ids = count(-5000, 1500)
    rows = [
        {"row_id": next(row_ids), "sheet_id": sheet_id, "cells": lines[line_index]}
        for line_index in range(max(map(len, SHEETS.values())))
        for sheet_id, lines in SHEETS.items()
        if line_index < len(lines)
    ]
    rng.shuffle(rows)
    return rows


def predictions(rng):
    choice = rng.choice
    outcomes = [
        (choice([1, 2, 3, 4, 99]), choice([0, 1, 2, None]), choice([0, 1, 5, None]))
        for _ in range(300)
    ]
    outcomes += (
        [(5, 1, 1)] * 13 + [(5, 1, 0)] * 7 + [(6, None, 1), (8, 1, 1), (9, 1, 1)]
    )
    rows = [
        {
            "prediction_id": prediction_id,
            "run_id": run_id,
            "card_id": choice([*range(25), 9999, None]),
            "scored_at": choice([random_timestamp(rng)] * 9 + [None]),
            "y_true": y_true,
            "y_pred": y_pred,
        }
        for prediction_id, (run_id, y_true, y_pred) in enumerate(outcomes)
    ]
    return with_duplicate_deliveries(rng, rows)


def runs():
    names = ["a", "a", "A", None, "edge", "blank", "idle", "z", "Z"]
    statuses = [
        "PASSED",
        "FAILED",
        "failed",
        "",
        "PASSED",
        None,
        "PASSED",
        "PASSED",
        "PASSED",
    ]
    return [
        {"run_id": i, "model_name": name, "started_at": START, "test_status": status}
        for i, (name, status) in enumerate(zip(names, statuses), start=1)
    ]
