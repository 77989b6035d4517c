"""Generate a small random warehouse with a high rate of edge cases.

It has name collisions, tied and boundary timestamps, nested folders, cyclic graphs and key skew:
a third of each log refers to one table. All names, including the SQL-like ones, are synthetic.
"""

import random
from datetime import datetime, timedelta

from tests.support import OWNER, after_start, make_change, make_request, table

TABLE_NAMES = [f"T{i}" for i in range(40)] + [
    *(
        "HOT",
        "hot",
        "Hot",
        "HOT PURGE --",
        "HOT\n",
        "HOT$1",
        "$HOT",
        "A.HOT",
        '"T1"',
        "ONLY_lower",
    ),
    *("STRASSE", "STRAßE", "É", "é", "T😀", "AAB", "AB", "A", " ", "", "L" * 300),
]
MALFORMED_NAMES = [
    *(
        None,
        "",
        "\t\r\n",
        " ",
        " t2",
        "t3\n",
        "x.t4",
        "x.y.t5",
        "t6.",
        '"t7"',
        '""',
        '"',
    ),
    *(
        ' "t8"',
        "t%",
        "straße",
        "ſtrasse",
        "t😁",
        "😀",
        "aaab",
        "ba",
        "v1",
        "only_lower",
    ),
    *("l" * 299, "elsewhere", "never", "l" * 4000),
]
OWNERS = [OWNER, "STAGING", "recommendation"]
FOLDERS = [
    None,
    "",
    "/w/a",
    "/w/a/",
    "/w/a//",
    "/w/ab",
    "/w/A",
    "/w/a/d=1",
    "/w//a",
    "rel",
    "/é",
]
CALLERS = [OWNER, "recommendation", "ANN", "BOB", "CY", "R1"]


def generate_edge_case_tables(seed):
    rng = random.Random(seed)
    tables = _generate_tables(rng)
    table_ids = [row["table_id"] for row in tables] + [999]
    return {
        "all_tables": tables,
        "all_views": _generate_views(rng),
        "drop_requests": _with_duplicates(
            rng, [_random_request(rng, i) for i in range(700)]
        ),
        "catalog_changes": _with_duplicates(
            rng, [_random_change(rng, i) for i in range(300)]
        ),
        "storage_files": _with_duplicates(rng, _files(rng, tables)),
        "foreign_keys": _generate_foreign_keys(rng, table_ids),
        "table_grants": [
            (
                rng.choice(table_ids),
                rng.choice(["PUBLIC", "ANN", "ann", "R0", "R3", "R5"]),
                "SELECT",
            )
            for _ in range(120)
        ],
        "role_members": [
            *(("R0", "R1"), ("R1", "R2"), ("R2", "R0"), ("R2", "BOB")),
            *(("R3", "R4"), ("R4", "PUBLIC"), ("R5", "R5")),
        ],
        "system_privileges": [
            *(
                ("R0", "DROP ANY TABLE"),
                ("R0", "DROP ANY TABLE"),
                ("ann", "DROP ANY TABLE"),
            ),
            *(("PUBLIC", "DROP ANY VIEW"), ("CY", "drop any table")),
        ],
    }


def with_owner_renamed(data, new_owner):
    """Return a copy of ``data`` with the main schema name recursively replaced by ``new_owner``."""
    if isinstance(data, dict):
        return {
            key: with_owner_renamed(value, new_owner) for key, value in data.items()
        }
    if isinstance(data, list | tuple):
        return [with_owner_renamed(value, new_owner) for value in data]
    return new_owner if data == OWNER else data


def _generate_tables(rng):
    names = [
        (owner, name) for owner in OWNERS for name in TABLE_NAMES if rng.random() < 0.85
    ]
    names += [
        ("STAGING", "ELSEWHERE"),
        (OWNER, "TMP_USER_SCORES"),
        (OWNER, "TMP_USERXSCORES"),
    ]
    names += [(OWNER, f"IDLE{i}") for i in range(12)]
    read_times = [
        datetime(2024, 1, 1),
        datetime(2024, 11, 30, 23, 59, 59),
        datetime(2024, 12, 1),
    ]
    return [
        table(
            table_id,
            name,
            owner=owner,
            table_type=rng.choice(["MANAGED", "MANAGED", "EXTERNAL", "managed"]),
            folder=rng.choice(FOLDERS) if rng.random() < 0.3 else f"s3://b/t{table_id}",
            num_rows=rng.choice([None, 0, 7]),
            last_read_at=rng.choice([None, *read_times]),
        )
        for table_id, (owner, name) in enumerate(names, -5)
    ]


def _generate_views(rng):
    def random_source():
        name = rng.choice(
            [f"V{rng.randrange(25)}"] * 3 + [rng.choice(TABLE_NAMES), "IDLE0", None]
        )
        entry = {"owner": rng.choice([OWNER] * 6 + [None]), "object_name": name}
        return rng.choice([entry] * 9 + [None])

    source_lists = [
        None,
        [],
        *([random_source() for _ in range(rng.randint(1, 4))] for _ in range(48)),
    ]
    source_lists[2].append({"owner": OWNER, "object_name": "HOT"})
    return [
        (i, OWNERS[i // 25], f"V{i % 25}", sources, None)
        for i, sources in enumerate(source_lists)
    ]


def _generate_foreign_keys(rng, ids):
    edges = [
        (rng.choice(ids[:12] + [999]), rng.choice(ids[:12] + [999])) for _ in range(20)
    ]
    edges += [
        (ids[i], ids[i + rng.randint(1, 3)]) for i in rng.choices(range(12, 30), k=25)
    ]
    edges += [(rng.choice(ids), rng.choice(ids)) for _ in range(25)]
    edges += [
        (ids[-2], ids[-3]),
        (ids[-3], ids[-2]),
        (ids[-4], ids[-4]),
        (999, ids[-5]),
    ]
    return [(i, f"FK{i}", child, parent) for i, (child, parent) in enumerate(edges)]


def _files(rng, tables):
    folders = sorted(
        {row["folder"] for row in tables if row["folder"]} | {"/lost", "/w"}
    )
    paths = {
        folder + suffix
        for folder in folders
        for suffix in ("", "/f", "/d=1/x/f", "x/f")
    }
    return [
        (path, rng.choice([None, 0, 5, 2**40]), after_start())
        for path in sorted(paths | {"", "/f"})
    ]


def _random_timestamp(rng):
    step = rng.choice([timedelta(seconds=5), timedelta(minutes=30)])
    boundary = after_start(hours=rng.choice([0, 22])) + step * rng.randrange(60)
    return boundary + timedelta(microseconds=rng.choice([0, 0, 0, 1, -1]))


def _random_origin(rng):
    return {
        "run_id": rng.choice([None, 1, 1, 1, 1, 2, -3]),
        "script": rng.choice([None, "a.sql", "A.sql"]),
        "received_at": datetime(2025, 3, rng.choice([10, 15, 20, 29, 31])),
    }


def _random_request(rng, request_id):
    name = rng.choice(
        [
            "hot",
            rng.choice(TABLE_NAMES),
            rng.choice([rng.choice(TABLE_NAMES), *MALFORMED_NAMES]),
        ]
    )
    name = name and rng.choice([name, name.lower()])
    return make_request(
        request_id,
        name,
        _random_timestamp(rng),
        caller=rng.choice(CALLERS),
        **_random_origin(rng),
    )


def _random_change(rng, change_id):
    change_type = rng.choice(["CREATE", "CREATE", "CREATE", "DROP", "ALTER", "create"])
    name = rng.choice(
        ["HOT", rng.choice(TABLE_NAMES), rng.choice([*TABLE_NAMES, "BA", "IDLE1"])]
    )
    owner = rng.choice([OWNER, OWNER, *OWNERS])
    return make_change(
        change_id,
        change_type,
        name,
        _random_timestamp(rng),
        owner=owner,
        **_random_origin(rng),
    )


def _with_duplicates(rng, rows):
    """Return shuffled rows with a sample duplicated and one row repeated many times."""
    rows = rows + rng.sample(rows, len(rows) // 10) + rows[:1] * (len(rows) // 4)
    rng.shuffle(rows)
    return rows
