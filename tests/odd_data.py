"""Small synthetic tables made up mostly of edge-case values and duplicate keys."""

import json
import random

from feederlake.sources.datasets import INSTALLATION_COLUMNS
from feederlake.sources.feeds import (
    BUILT_IN_FEEDS,
    read_bundled_declaration,
    parse_declaration,
)
from tests.support import INF, NAN, TABLES, day

BLANKS = [None, "", "  "]
CIRCUITS = ["C1"] * 8 + [
    "C2",
    "C3",
    "C4",
    "C5",
    "c1",
    " C1",
    "C2 ",
    "C1\t",
    "\U0001f50c",
    "Ｃ",
]
NUMBERS = [0.004, 0.05, 0.25, 1.0, 1.5, 6.0] * 3
NUMBERS += [0.0, -0.0, -2.0, 1e-4, 2e7, NAN, INF, -INF, None]
NUMBER_TEXTS = ["4", "12.5", " 7 ", "+3", "1e2", ".5"] * 3
NUMBER_TEXTS += ["0", "-1", "NaN", "1e999", "1,2", "n/a"]
DAYS = ["2026-09-01", "2026-05-25", "2025-10-31", "2027-02-11"] * 3 + [
    *(
        "2026-2-3",
        "2026-07",
        "2026",
        " 2026-09-01",
        "2026-09-01T10:00:00",
        "2026-02-30",
        "TBD",
    )
]
LOAD_TIMES = [
    *(
        "2025-06-01",
        "2025-09-30 23:59:59",
        "2025-10-01",
        "2025-10-01 08:00",
        "2025-10-17",
    ),
    *("2026-01-01", "2026-03-08 02:30", "2026-05-01", "2026-05-01 09:00"),
]
ARRIVAL_TIMES = [
    "2026-03-08 02:30",
    "2026-05-01 09:00",
    "2026-06-30 23:59:59",
    "2026-07-01",
]

# Candidate values for string columns, keyed by column name suffix. The first match is used.
TEXTS = {
    ("circuitid", "circuit_id", "feeder", "cdf", "_location", "feeder_code"): CIRCUITS,
    ("section", "segment_id"): [f"S{n}" for n in range(150)] + ["S1", " S1", "s1"] * 30,
    ("id",): [f"P{n}" for n in range(60)] + ["P1"] * 30 + [" P1", "p1", "P1 "],
    ("type",): ["Solar", "pv", "PV ", "BESS", "wind", "Hydro", "Cogénération"],
    ("status",): [
        *(
            "Planned",
            "Approved",
            "Planned",
            "Approved",
            "APPROVED",
            "IN_PROGRESS",
            "In Progress",
        ),
        *(" cancelled", "Withdrawn", "COMPLETED"),
    ],
    ("hca_refresh_date",): [
        *("2025/05/24 22:15:00-05", "2025/05/24 22:15:00Z", "2026/01/01 01:00:00+0530"),
        *("2025/05/24 22:15:00", "2025/02/30 00:00:00Z", "2025/05/24 22:15:00-19"),
    ],
    ("installation_date",): [
        "05/25/2026",
        "07/01/2026",
        "01/31/2027",
        "6/5/2026",
        "02/30/2026",
    ],
    ("position",): [
        "10/01/2025 08:00",
        "03/08/2026 02:30",
        "01/01/2025 00:00",
        "10/01/2025",
    ],
    ("studied_on",): ["30.05.2025", "3.5.2025", "31.04.2025"],
    ("date",): DAYS,
    ("_kw", "_kv", "_km", "_mva"): NUMBER_TEXTS,
    ("address",): [
        *(
            "12 Mill Road, Aton 11111",
            "12 MILL ROAD Aton 11111 ",
            "13 Mill Road, Aton 11111",
        ),
        *(
            "134 Mill Roads, Aton 11111",
            "9 Elm St, Beton 22222-0001",
            "1 A 33333",
            "x11111",
        ),
    ],
    ("location",): [
        "North Yard",
        " north  yard",
        "NORTH YARD",
        "École",
        "école",
        "Ecole",
    ],
    ("",): ["x", 'say "no", twice', "back\\slash"],
}


def _random_value(rng, name, data_type):
    if data_type == "string":
        choices = next(
            values for suffixes, values in TEXTS.items() if name.endswith(suffixes)
        )
        return rng.choice(BLANKS if rng.random() < 0.1 else choices)
    if data_type == "double":
        return rng.choice(NUMBERS)
    return rng.choice(
        [None, 1, 3] if data_type == "int" else [None, 0, 1_750_000_000_000_000]
    )


def _random_rows(rng, schema):
    lineage_columns = ("record_id", "ingestion_timestamp", "ingestion_date")
    rows = []
    for record_id in range(240):
        row = {
            n: _random_value(rng, n, dtype)
            for n, dtype in schema.items()
            if n not in lineage_columns
        }
        if rows and rng.random() < 0.2:
            row = dict(rng.choice(rows))
        row |= {"record_id": record_id, "at": rng.choice(LOAD_TIMES)}
        if "ingestion_date" in schema and rng.random() < 0.05:
            row["ingestion_date"] = day("2025-12-31")
        rows.append(row)
    rows += rng.choices(rows, k=30)
    rng.shuffle(rows)
    return rows


def _random_requests(rng):
    dates = [None, day("1970-01-01"), day("2099-12-31"), day("2025-05-31")]
    dates += [
        day(f"{year}-{month:02}-01")
        for year in range(2022, 2027)
        for month in (3, 6, 11)
    ]
    date_columns = ("requested_on", "promised_on", "connected_on", "withdrawn_on")
    rows = [
        {
            "record_id": record_id,
            "utility_id": rng.choice("12"),
            "circuit_id": rng.choice(CIRCUITS + BLANKS),
            "rating_mw": rng.choice(NUMBERS),
            **{name: rng.choice(dates) for name in rng.sample(date_columns, 3)},
        }
        for record_id in range(400)
    ]
    return rows + rows[:30]


def _random_csv(rng, schema):
    extra_columns = {
        "meter_count": ["1", " 2 ", "3.5", ""],
        "installer_name": ["A, Ltd.", " "],
        "big": ["1", "99999999999999999999"],
        "seen": ["2026-01-01", " 2026-02-28 "],
        "flag": ["true", "FALSE"],
        "unfilled": [""],
        "": ["nameless"],
    }

    def random_cell(name):
        if name in extra_columns:
            return rng.choice(extra_columns[name])
        if schema[name] == "string":
            return _random_value(rng, name, "string") or ""
        return rng.choice(
            DAYS if schema[name] == "timestamp_ntz" else [*NUMBER_TEXTS, "", " "]
        )

    def format_line(cells):
        def maybe_quote(text):
            should_quote = "," in text or '"' in text or rng.random() < 0.1
            return '"' + text.replace('"', '""') + '"' if should_quote else text

        return ",".join(map(maybe_quote, cells))

    header = [name for name in schema if rng.random() < 0.9] + rng.sample(
        list(extra_columns), 3
    )
    header.append(rng.choice(header))
    if rng.random() < 0.5:
        rng.shuffle(header)
    lines = [
        format_line(rng.choice([name, name.upper(), f" {name} "]) for name in header)
    ]
    for _ in range(rng.choice([0, 12, 12, 12])):
        cells = [*map(random_cell, header), "surplus"][
            : len(header) + rng.choice([0, 0, 0, 0, -2, 1])
        ]
        lines += [format_line(cells), *rng.choice([[], [], [""], ["  "]])]
    line_sep = rng.choice(["\n", "\r\n"])
    return (
        rng.choice(["", "﻿", line_sep])
        + line_sep.join(lines)
        + rng.choice(["", line_sep])
    )


def _files(rng):
    feeds = [*BUILT_IN_FEEDS, *parse_declaration(read_bundled_declaration("utility3"))]
    installation_schema = dict.fromkeys(INSTALLATION_COLUMNS, "string")
    json_text = json.dumps(
        [
            {n: _random_value(rng, n, "string") for n in installation_schema}
            for _ in range(5)
        ]
        + [{}]
    )
    contents = {
        "utility3/install_der/a.csv": "Size_kW,site_code\n5,a\n7.5,a\n0,b\nn/a,c\nNaN,d\n9, \n",
        "shared/installations/a.JSON": json_text,
        "shared/installations/cut.json": json_text[:-9],
        "shared/installations/a.json.bak": json_text,
    }
    schemas = {
        "shared/installations": installation_schema,
        **{feed.folder: feed.columns for feed in feeds},
    }
    for folder, schema in schemas.items():
        csv_texts = [_random_csv(rng, schema) for _ in range(5)]
        for index, text in enumerate([*csv_texts, csv_texts[0], csv_texts[0], "", ""]):
            contents[f"{folder}/file {index}.csv"] = text
    return [
        dict(zip(("utility", "feed", "file_name"), path.split("/"), strict=True))
        | {"content": text, "at": rng.choice(ARRIVAL_TIMES)}
        for path, text in rng.sample(list(contents.items()), len(contents))
    ]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table, to be passed to ``write_tables``."""
    rng = random.Random(seed)
    areas = [("11111", "Aton", "Hill", "North"), ("22222", "Beton", "Unknown", "North")]
    ingested_schemas = {
        name: schema
        for name, schema in TABLES.items()
        if "ingestion_timestamp" in schema
    }
    return {
        **{
            name: _random_rows(rng, schema) for name, schema in ingested_schemas.items()
        },
        "landing_files": _files(rng),
        "connection_history": _random_requests(rng),
        "service_areas": [
            dict(zip(TABLES["service_areas"], a, strict=True)) for a in areas
        ],
    }
