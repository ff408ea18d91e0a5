"""An export full of hard cases. Every value, the corrupted text included, is made up for the tests.

Values come from short lists, so ties, repeats, key collisions and bin edges all occur many times.
"""

import csv
import io
import json
import random
from datetime import datetime, timedelta

from moorline.schemas import INPUT_SCHEMAS

EPOCH = datetime(1970, 1, 1)
AS_OF = datetime(2025, 1, 1)
MICROSECOND = timedelta(microseconds=1)

TEXTS = [
    None,
    "",
    " ",
    "NA",
    "Reef",
    "Reef ",
    "a,b",
    'say "hi"',
    "two\nlines",
    "cr\r\nlf",
    "back\\",
    "#1",
]
TEXTS += ["Skär", "😀", "ｚ"]
NAMES = [
    None,
    "",
    "c",
    "b_c",
    "C",
    "c_30m",
    "Reef",
    "reef",
    "Re-ef",
    "Reeef",
    "Réef",
    "Ree😀",
    "-",
    "ee",
    "a,b",
]
SITES = [None, "", "new", "new", "New", "a", "a", "a", "a_b", "a_b", "NA", "Ü"]
GROUPS = [None, None, "", "North", "North", "South", "G_x", "é"]
CODES = [
    None,
    "",
    "0",
    "00.0",
    "NA",
    "7\n",
    "1.0.0",
    "٣",
    " 12 ",
    "12.0",
    "012",
    *map(str, range(11, 19)),
]
PLACES = [None, None, "", "upper", "lower", "tributary", "Tributary"]

BIN_EDGE_DATES = [
    AS_OF + timedelta(days=days - 180) for days in (0, 1, 7, 8, 14, 21, 28, 32, 35)
]
DATES = [
    None,
    EPOCH,
    datetime(1969, 12, 31, 23, 59, 59, 500000),
    datetime(2023, 1, 1),
    datetime(2023, 6, 30),
    datetime(2023, 6, 30, 9),
    datetime(2023, 12, 28),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 12, 31, 23),
    AS_OF,
    datetime(2031, 5, 5),
    *BIN_EDGE_DATES,
    *(edge + MICROSECOND for edge in BIN_EDGE_DATES[:4]),
]
EDIT_DATES = [
    datetime(2018, 5, 5),
    datetime(2019, 1, 1),
    datetime(2022, 3, 1) - MICROSECOND,
    datetime(2022, 3, 1),
    datetime(2022, 3, 1) + MICROSECOND,
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 11, 3, 1, 30),
    AS_OF,
    AS_OF + MICROSECOND,
]
INVALID_POSITIONS = [(None, None), (0.0, 0.0), (5.0, None), (None, 5.0), (95.0, 5.0)]
INVALID_POSITIONS += [(0.0, 180.0), (0.0, -180.0), (90.0, 7.0)]
HARBOURS = [(-34.0, 25.0), (0.0, 179.99), (89.99, 0.0), (0.001, -0.001)]


def _random_position(rng: random.Random) -> tuple:
    if rng.random() < 0.3:
        return rng.choice(INVALID_POSITIONS)
    latitude, longitude = rng.choice(HARBOURS)
    jitter = rng.choice([0.0, 0.001, 0.02, 0.1])
    lon_offset = (
        rng.uniform(-180, 180) if latitude > 89 else rng.uniform(-jitter, jitter)
    )
    return (
        min(90.0, latitude + rng.uniform(-jitter, jitter)),
        (longitude + lon_offset + 180) % 360 - 180,
    )


def _random_value(rng: random.Random, column: str):
    if column in ("editdate", "creationdate"):
        return None if rng.random() < 0.08 else rng.choice(EDIT_DATES)
    values_by_column = {
        "site": SITES,
        "satellite_short": [None, "", "a", "SAT", "NA"],
        "cmp_type": [None, "m", "m", "m", "m", "m_a", ""],
        "utr_array_type": [None, "30m", "30m", "30m", "60m", "80m", "30m_30m"],
        "ct_deployment": [None, "North_upper", "G_x_lower", "plain", "North_", "_"],
        "ct_place": PLACES,
        "tributary_shortname": [None, "", "brook"],
        "new_ct_service_group": [None, "no", "yes", "Yes"],
    }
    if column in values_by_column:
        return rng.choice(values_by_column[column])
    if column.endswith("_date"):
        return rng.choice(DATES)
    if column.endswith(("_deployment", "gps_name")):
        return rng.choice(NAMES)
    if "service_group" in column:
        return rng.choice(GROUPS)
    if column.startswith("hobo") or column.endswith(("_code", "_imei", "_serial")):
        return rng.choice(CODES)
    return rng.choice(TEXTS)


def _random_row(rng: random.Random, table: str, object_id: int) -> dict:
    row = {column: _random_value(rng, column) for column in INPUT_SCHEMAS[table].names}
    row |= {"objectid": object_id, "globalid": f"{table[0]}{object_id}"}
    if table != "visits":
        row["parentglobalid"] = rng.choice(
            [None, "", "{V1}", "V2 ", "gone", *(f"v{n}" for n in range(1, 55))]
        )
        row |= zip(
            (column for column in list(row) if column.endswith("itude")),
            _random_position(rng),
        )
    return row


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    all_rows = rows + rng.choices(rows, k=len(rows) // 8)
    rng.shuffle(all_rows)
    return all_rows


def _random_changes(rng: random.Random, records: list[dict]) -> list[dict]:
    changes = []
    for change_id in range(1, 200):
        object_id = rng.randrange(1, 500, 3)
        change_type = rng.choice(["add", "update", "update", "delete", "Delete"])
        row = _random_row(rng, "utr_records", object_id)
        if change_type == "delete":
            row = {"objectid": object_id, "globalid": row["globalid"]}
        elif rng.random() < 0.4:
            row = rng.choice(records) | rng.choice(
                [{}, {"notes": "checked"}, {"station": "Moved"}]
            )
        changes.append(
            row
            | {
                "change_id": change_id,
                "change_type": change_type,
                "changed_at": rng.choice(EDIT_DATES),
            }
        )
    return changes


def _random_feature(rng: random.Random, line_id: int) -> dict:
    layer = rng.choice(["visits", "visits", "utr", "gtp", "adcp", "ct"])
    row = _random_row(
        rng, layer if layer == "visits" else f"{layer}_records", rng.randrange(1, 60)
    )
    attributes = {
        name: (
            (value - EPOCH) // timedelta(milliseconds=1)
            if isinstance(value, datetime)
            else value
        )
        for name, value in rng.sample(list(row.items()), len(row) - rng.randrange(3))
    }
    if rng.random() < 0.5:
        edge_case_value = rng.choice(
            [None, 17, -3, 1.0, 2.5, 1e21, "", "12", "NaN", True, [1], {"objectid": 1}]
        )
        attributes[rng.choice([*row, "OBJECTID", "unknown", "ct_latitude"])] = (
            edge_case_value
        )
    text = json.dumps(
        {"geometry": {"x": 1}, "attributes": attributes},
        ensure_ascii=rng.random() < 0.5,
    )
    if rng.random() < 0.15:
        malformed = [
            None,
            "",
            "null",
            "[]",
            "{}",
            text[:-9],
            text + "}",
            f"{text},{text}",
            f"[{text}]",
        ]
        text = rng.choice(
            [
                *malformed,
                '{"attributes":{}}',
                '{"attributes":[]}',
                '{"attributes":"{}"}',
                f" {text}\n",
            ]
        )
    return {
        "line_id": line_id,
        "layer": rng.choice([layer] * 20 + ["attachments", "UTR"]),
        "feature_json": text,
    }


def _random_saved_record(rng: random.Random, line_id: int) -> dict:
    numbers = ["", "1", "7.0", "-3.5", "+14", "21.", ".5", "2.8e1", "28.0001"] * 6 + [
        "NaN",
        "1,5",
        " 1",
        "1d",
        "e5",
    ]
    dates = ["", "2024-03-10 02:30:00", "2024-02-29", "2023/07/01 09:05"] * 9 + [
        "2023-02-29",
        "2023-1-5",
        "2023/07/01",
        "2023-07-01T09:00:00",
        "2023-07-01 24:00:00",
        "2023-07-01 23:59:60",
        "2023-07-01 ",
    ]
    choices = [
        NAMES + ["utr_deployments"],
        TEXTS,
        TEXTS,
        numbers,
        numbers,
        *[CODES] * 8,
        dates,
        dates,
        numbers,
    ]
    fields = [rng.choice(values) for values in choices] + ["", "extra"]
    buffer = io.StringIO()
    csv.writer(buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])).writerow(
        fields[: rng.choice([16] * 16 + [1, 15, 17, 18])]
    )
    text = rng.choice(
        [buffer.getvalue().removesuffix("\r\n")] * 30 + [None, "", " ", "," * 15]
    )
    return {"line_id": line_id, "saved_at": rng.choice(EDIT_DATES), "csv_text": text}


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    sizes = {
        "visits": 60,
        "utr_records": 400,
        "gtp_records": 150,
        "adcp_records": 100,
        "ct_records": 150,
    }
    tables = {
        name: [_random_row(rng, name, i) for i in range(1, size + 1)]
        for name, size in sizes.items()
    }

    moorings = tables["utr_records"]
    for object_id in range(401, 470):
        overrides = rng.choice(
            [{}, {"parentglobalid": "v3"}, {"utr_deployment": rng.choice(NAMES)}]
        )
        moorings.append(
            rng.choice(moorings[-120:])
            | {"objectid": object_id, "globalid": f"u{object_id}"}
            | overrides
        )

    tables["utr_changes"] = _random_changes(rng, moorings)
    tables["site_list"] = [
        {"name": rng.choice(SITES), "label": rng.choice(TEXTS)} for _ in range(10)
    ]
    tables["site_list"] += [{}, {"name": "", "label": ""}]
    tables["adcp_list"] = [
        {
            "name": rng.choice(NAMES),
            "label": rng.choice(TEXTS),
            "sites": rng.choice(SITES),
        }
        for _ in range(150)
    ]
    tables = {name: _with_duplicates(rng, rows) for name, rows in tables.items()}
    tables["survey_export"] = [
        _random_feature(rng, line_id) for line_id in range(1, 500)
    ]
    tables["saved_details"] = [
        _random_saved_record(rng, line_id) for line_id in range(1, 400)
    ]
    return tables
