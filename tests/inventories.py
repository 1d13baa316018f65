"""Small test inventories. All patient numbers, barcodes and attribute values are synthetic."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from specimenflow.sources.schemas import REQUIRED_COLUMNS, known_columns

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(20,10)": pa.decimal128(20, 10),
}


def to_arrow_table(table: str, rows: list[tuple | dict]) -> pa.Table:
    """Build an Arrow table from dicts or tuples in column order. Omitted columns are null."""
    columns = known_columns(table)
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns.items()])
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def write(folder: Path, tables: dict[str, list]) -> str:
    """Write every inventory table as Parquet. Tables missing from ``tables`` are written empty."""
    folder.mkdir(exist_ok=True)
    for table in REQUIRED_COLUMNS:
        pq.write_table(
            to_arrow_table(table, tables.get(table, [])), folder / f"{table}.parquet"
        )
    return str(folder)


BLOOD, SERUM, PLASMA, COHORT_PLASMA = 1, 2, 3, 4

CODES = [
    (BLOOD, "specimen_type", "Whole blood", "Blood"),
    (SERUM, "specimen_type", "Serum aliquot", "SerumB100"),
    (PLASMA, "specimen_type", "Plasma aliquot", "Plasma"),
    (COHORT_PLASMA, "specimen_type", "Plasma, 1000 µL", "PlasmaL1000"),
    (5, "specimen_type", None, "Serum B"),
    (6, "specimen_type", "Plasma ≤ old code", "Plasma"),
    (7, "specimen_type", "Typed by hand", "Plasma "),
    (8, "specimen_type", "Unlabelled", None),
    (1, "study", "First study", "KDCS"),
    (2, "study", "Second study", "kdcs"),
    (3, "study", "Third study", None),
    (4, "study", "Fourth study", "Żar, arm B/2 " + "x" * 50),
    (1, "center", "North laboratory", "North"),
    (2, "center", "East laboratory", ' East, "annex"\nwing '),
    (3, "center", "Unnamed laboratory", None),
    (1, "container_type", "Upright freezer", "Freezer"),
    (2, "container_type", "Cardboard box", "Box"),
]

_DRAWN_AT = datetime(2020, 3, 10, 23, 59, 59)
_CREATED_AT = datetime(2020, 3, 11, 8)
_HALF_QUANTITY = Decimal("0.5")

# Small enough to compute every expected result by hand.
CLINIC_INVENTORY = {
    "code_lists": CODES,
    "patients": [(1, "P1", 1), (2, "P2", 1), (3, "P3", 2)],
    "collection_events": [(10, 1, 1), (11, 1, 2), (20, 2, 1), (30, 3, 1), (40, 2, 2)],
    "containers": [
        (1, "FZ", 1, 1),
        (2, "FZ01", 1, 2, 1),
        (3, "SSBH08", 1, 2, 1),
        (4, "SS02", 1, 2, 1),
        (5, "ss03", None, 2, 1),
        (6, None, 1, 2, 1),
    ],
    "specimens": [
        (100, "T100", 100, BLOOD, 10, 1, 1, _DRAWN_AT, Decimal(10)),
        (101, "A101", 100, SERUM, 10, 1, 1, _CREATED_AT, _HALF_QUANTITY, 100),
        (102, "A102", 100, SERUM, 10, 1, 1, _CREATED_AT, _HALF_QUANTITY, 100),
        (103, "A103", 100, SERUM, 10, 1, 1, _CREATED_AT, _HALF_QUANTITY, 100),
        (104, "A104", 100, SERUM, 10, 1, 1, _CREATED_AT, None, 100),
        (105, "A105", 100, SERUM, 10, 1, 2, _CREATED_AT, _HALF_QUANTITY, 100),
        (106, "A106", 100, PLASMA, 10, 1, 1, _CREATED_AT, Decimal("0.0000000001"), 100),
        (107, "A107", 100, PLASMA, 10, 1, 1, _CREATED_AT, Decimal(1), 100),
        (
            108,
            "A108",
            100,
            SERUM,
            11,
            1,
            1,
            datetime(2020, 4, 20, 8),
            _HALF_QUANTITY,
            100,
        ),
        (109, "A109", None, SERUM, 10, 1, 1, _CREATED_AT, _HALF_QUANTITY, 100),
        (110, "A110", 100, SERUM, 10, 1, 1, _CREATED_AT, _HALF_QUANTITY, 100),
        (200, "T200", 200, BLOOD, 20, None, 1, datetime(2020, 6, 1), Decimal(10)),
        (201, "A201", 200, PLASMA, 20, 1, 1, datetime(2020, 6, 2, 9), Decimal(1), 200),
        (300, "T300", 300, BLOOD, 30, 1, 1, datetime(2020, 3, 10, 12), Decimal(10)),
        (
            301,
            "A301",
            300,
            PLASMA,
            30,
            1,
            1,
            datetime(2020, 3, 10, 13),
            Decimal(1),
            300,
        ),
    ],
    "specimen_positions": [
        (101, 2, "A1"),
        (102, 3, "A1"),
        (103, 4, "A1"),
        (105, 2, "A2"),
        (106, 2, "A3"),
        (107, 5, "A1"),
        (108, 2, "A4"),
        (109, 2, "A5"),
        (110, 6, "A1"),
        (201, 2, None),
        (301, 2, "B1"),
    ],
    "dispatches": [(1,), (2,), (3,), (4,)],
    "dispatch_specimens": [(1, 1, 201), (2, 2, 201), (3, 3, 104), (4, 3, 101)],
    "event_attrs": [(1, 10), (2, 20), (3, 20), (4, 40)],
    "pull_requests": [
        (1, "P1", "2020-03-05", "1"),
        (2, "P1", "2020-03-15", "5"),
        (3, "P1", "2020-03-04", "1"),
        (4, "P1", "2020-03-16", "1"),
        (5, "P2", "2020-06-01", "0"),
        (6, "P3", "2020-03-10", "1"),
        (7, "P1", "not-a-date", "1"),
        (8, "P1", "2020-3-10 9:30", "all"),
    ],
    "pull_patients": [("P1",), ("P1",), ("P2",), ("P3",), ("P9",), (None,)],
    "delete_keys": [(1, "A201"), (2, "T200"), (3, "A104"), (4, "NOPE"), (5, "A201")],
}

# Synthetic values that are deliberately malformed.
_EDGE_CASE_PNUMBERS = [
    "pa-001",
    "PA001 ",
    " PA002",
    'PA,"3"',
    "PŽ😀4",
    "P\uffee",
    "",
    "-",
    "P" * 101,
]
_EDGE_CASE_DATES = [
    None,
    "",
    " 2020-03-01",
    "2020-02-30",
    "2020-03-01\n",
    "2020-03-01T10:00",
    "01/03/2020",
    "2020-03",
    "0000-01-01",
    "0001-1-1",
    "9999-12-31",
    "２０２０-03-01",
    '2020-3-8 or so,\r\n"ask"',
]
_EDGE_CASE_COUNTS = [
    None,
    "",
    " 1",
    "1\n",
    "1.0",
    "-1",
    "+2",
    "007",
    "2147483647",
    "2147483648",
    "٣",
]
_CONTAINER_LABELS = [
    "SSBH08",
    "SSBJ06",
    "SSBJ07",
    "SS",
    "ssA",
    " SS1",
    "",
    None,
    "Ł" * 260,
    "a/b",
]
_EVENT_ATTR_VALUES = [
    "Withdrawn ",
    "70",
    "70.25",
    "70.255",
    "1000",
    " 70",
    "70,5",
    "70\n",
    "",
    None,
    "a\nb",
]


def messy(seed: int) -> dict[str, list]:
    """Generate an inventory with few patients and dates, many ties and varied data quality issues.

    The dates span a daylight saving transition. The data is skewed: about a third of it belongs
    to patient 1.
    """
    rng = random.Random(seed)
    start = datetime(2020, 2, 20)

    def maybe_corrupt(value, *replacements, rate=0.05):
        return rng.choice([None, *replacements]) if rng.random() < rate else value

    def random_fk(max_id):
        return maybe_corrupt(rng.randint(1, max_id), 9000 + rng.randint(1, 3))

    def random_timestamp():
        return start + timedelta(
            days=rng.randrange(0, 60, 2), minutes=rng.choice([0, 150, 1439])
        )

    pnumbers = [f"PA{n:03d}" for n in range(1, 13)] + _EDGE_CASE_PNUMBERS
    patients = [
        (
            n,
            pnumber,
            1 if n < 4 else maybe_corrupt(rng.choice([1, 1, 1, 1, 2, 3, 4]), 77),
        )
        for n, pnumber in enumerate(pnumbers, 1)
    ]
    events = [
        (
            n,
            rng.choice([1, random_fk(21), random_fk(21)]),
            maybe_corrupt(rng.randint(1, 12), rate=0.1),
        )
        for n in range(1, 121)
    ]
    containers = [
        (n, f"F{n}", n, maybe_corrupt(1, rate=0.3), None, None) for n in range(1, 4)
    ] + [
        (
            n,
            (
                _CONTAINER_LABELS[n - 4]
                if n - 4 < len(_CONTAINER_LABELS)
                else f"B{n % 25}"
            ),
            maybe_corrupt(random_fk(3), n - 1),
            2,
            maybe_corrupt(rng.randint(1, n - 1), n, n + 1, 9001, rate=0.2),
            rng.choice([None, -1, 0, 10, 81]),
        )
        for n in range(4, 51)
    ]

    specimens = []
    while len(specimens) < 1500:
        top_id = len(specimens) + 1
        event_id = random_fk(115)
        drawn_at = random_timestamp()
        for n in range(top_id, top_id + rng.randint(1, 12)):
            type_id = (
                BLOOD if n == top_id else rng.choice([2, 2, 3, 3, 4, 4, 4, 5, 6, 7])
            )
            created_at = drawn_at + timedelta(
                minutes=rng.choice([-5, 0, 30, 61, 90, 2000])
            )
            barcode = rng.choice(
                [f"s-{n - 1}", f"S{n - 1} ", f'S,"{n}"Ł', f"{n}" + "S" * 100]
            )
            parent_id = maybe_corrupt(
                rng.choice([top_id, n - 1]), n, n + 1, n + 2, 9001, rate=0.1
            )
            quantity = Decimal(rng.choice(["0.5", "0.5", "0.55", "0.05", "5", "1"]))
            specimens.append(
                (
                    n,
                    barcode if rng.random() < 0.04 else f"S{n}",
                    maybe_corrupt(top_id, 9001, n - 1, rng.randint(1, 1500), rate=0.08),
                    maybe_corrupt(type_id, 8, 99),
                    maybe_corrupt(event_id, random_fk(115), random_fk(115), rate=0.04),
                    maybe_corrupt(rng.choice([1, 1, 2, 3]), 99),
                    maybe_corrupt(1, 2, 2, 3, rate=0.2),
                    maybe_corrupt(
                        drawn_at if n == top_id else created_at,
                        datetime(1969, 12, 31, 23, 45, 0, 1),
                    ),
                    maybe_corrupt(
                        quantity, Decimal(0), -quantity, quantity * 1000, rate=0.15
                    ),
                    None if n == top_id else parent_id,
                    (
                        event_id
                        if n == top_id
                        else maybe_corrupt(None, random_fk(115), rate=0.3)
                    ),
                    None,
                    None,
                    maybe_corrupt(rng.randint(0, 2)),
                )
            )
    slots = ["A1", "a1", " A1 ", "", None, "é1", "É1", *(f"B{n}" for n in range(40))]
    positions = [
        (n, random_fk(50), rng.choice(slots))
        for n in range(1, 1520)
        if rng.random() < 0.8
    ]

    def generate_request(n):
        day = (random_timestamp() + timedelta(days=rng.randint(-20, 20))).date()
        raw_date = rng.choice(
            [f"{day}", f"{day.year}-{day.month}-{day.day}", f"{day} 14:30"]
        )
        pnumber = rng.choice([pnumbers[0], *rng.choices(pnumbers, k=2)])
        typos = [
            pnumber.lower(),
            pnumber[1:],
            pnumber + "7",
            "AP" + pnumber[2:],
            pnumber[:-1] + "😀",
        ]
        return (
            3 * n - 50,
            maybe_corrupt(pnumber, *typos, rate=0.15),
            maybe_corrupt(raw_date, *_EDGE_CASE_DATES, rate=0.15),
            maybe_corrupt(
                str(rng.choice([0, 1, 1, 2, 3, 9])), *_EDGE_CASE_COUNTS, rate=0.2
            ),
        )

    dispatched_ids = rng.sample(range(1, 1500), 90)
    dispatch_links = [
        (n, random_fk(70), maybe_corrupt(rng.choice(dispatched_ids), 9001))
        for n in range(1, 131)
    ]
    dispatch_links += [
        (200 + n, dispatch_id, specimen_id)
        for n, dispatch_id, specimen_id in dispatch_links[:10]
    ]
    event_ids_to_delete = rng.sample(range(1, 116), 12)
    barcodes = [
        row[1]
        for row in specimens
        if row[4] in event_ids_to_delete
        or rng.random() < (0.7 if row[0] in dispatched_ids else 0.02)
    ]
    barcodes += [*barcodes[:15], None, None, "", "nobody", barcodes[0].lower() + " "]
    rng.shuffle(barcodes)
    attr_names = [
        "consent",
        "fasting",
        "kit_lot",
        "note",
        "weight_kg",
        "weight_kg",
        "Consent",
        None,
    ]
    return {
        "code_lists": CODES,
        "patients": patients,
        "collection_events": events,
        "containers": containers,
        "specimens": specimens,
        "specimen_positions": positions,
        "dispatches": [
            (
                n,
                random_fk(3),
                random_fk(3),
                maybe_corrupt(random_timestamp(), rate=0.15),
                maybe_corrupt(random_timestamp(), rate=0.15),
            )
            for n in range(1, 76)
        ],
        "dispatch_specimens": dispatch_links,
        "event_attrs": [
            (n, random_fk(120), rng.choice(attr_names), rng.choice(_EVENT_ATTR_VALUES))
            for n in range(1, 601)
        ],
        "pull_requests": [generate_request(n) for n in range(400)],
        "pull_patients": [
            (n,) for n in [pnumbers[0], *rng.choices(pnumbers, k=25), None, "nobody"]
        ],
        "delete_keys": [(2 * n - 9, barcode) for n, barcode in enumerate(barcodes)],
        "site_patients": [(n, maybe_corrupt(f"S{n % 9}")) for n in range(15, 60)],
        "patient_reviews": [
            (
                n,
                maybe_corrupt(n % 60),
                n % 60 // 3 * 3 + rng.randrange(3),
                maybe_corrupt(rng.random() < 0.8),
            )
            for n in range(100)
        ],
    }
