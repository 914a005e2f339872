"""A small edge-case dataset with skewed keys, ties, nulls, duplicates and boundary values.

All data is synthetic, including the malformed names and CSV lines.
"""

import random
from datetime import datetime, timedelta

from waybill import domain
from waybill.ingest.validation import HEADER

LISTED_CITIES = [
    "Oslo",
    "Paris",
    "Rome",
    "Kraków",
    'L\'Isle, "Old"',
    "Ξάνθη",
    "Ｚed",
    "𐐀land",
    "Idle",
]
CITIES = [
    *["Oslo"] * 6,
    *LISTED_CITIES[:-1] * 2,
    *[
        "oslo",
        " Rome",
        "Krakow",
        "Krako\u0301w",
        "",
        "NULL",
        "a\nb",
        "c\\",
        "Unlisted",
        None,
        None,
    ],
]
REGIONS = [*domain.REGIONS * 3, "EU_ISLES", "EU_UPLAND", "EU_FREE", "eu_west", "", None]
STATUSES = [
    *domain.STATUSES,
    "Delayed",
    "Delayed",
    "In-Transit",
    "In-Transit",
    "delayed",
    "",
    None,
]
WEIGHTS = [0.24, 0.25, 4.99, 5.0, 10.0, 10.0, 10.01, 33.3, 75.0, 75.01, 0.0, -1.0, None]
COSTS = [
    4.7,
    4.71,
    12.99,
    13.0,
    13.01,
    13.5,
    20.1,
    133.0,
    133.01,
    188.25,
    0.0,
    -5.5,
    9999.99,
    None,
]

CSV_LINES = [
    "P1,Oslo,Paris,EU_WEST,Delayed,1.5,20.25",
    "P2,Oslo,,,Delayed,,",
    "P3, Oslo ,Rome,EU_SOUTH,Delayed,-0.125,007",
    '"P4","L\'Isle, ""Old""","","EU_WEST","Delayed","2","3.12345"',
    'P5,"""",",",EU_WEST,Delivered,1,1234567890123456789',
    "P6,,Kraków,EU_NORTH,Delayed,1,2",
    'P7,"carriage\rreturn",back\\slash,EU_NORTH,Delayed,1,2',
    'P8,"' + 'long ""text"", ' * 2000 + '",Rome,EU_SOUTH,Delayed,1,2',
    "",
    ",,,,,,",
    '"",Oslo,Paris,EU_WEST,Delayed,1,NaN',
    "P9,Oslo,Paris,EU_WEST,Delayed,1",
    "P9,Oslo,Paris,EU_WEST,Delayed,1,2,",
    'P9,Os"lo,Paris,EU_WEST,Delayed,1,2',
    'P9,"Oslo"x,Paris,EU_WEST,Delayed,1,2',
    'P9, "Oslo",Paris,EU_WEST,Delayed,1,2',
    'P9,"Oslo,Paris,EU_WEST,Delayed,1,2',
    *[
        f"P9,Oslo,Paris,EU_WEST,Delayed,1,{n}"
        for n in ("NaN", "1e3", "1.", ".5", "+1", " 1", "٣")
    ],
    "P9,Oslo,Paris,EU_WEST,Delayed,1,2\r",
    'P9,Oslo,Paris,EU_WEST,Delayed,"1,5",2',
    HEADER,
]

# The first line of each input file. The file names exercise path-handling edge cases.
CSV_FILES = {
    "plain.csv": HEADER,
    "_hidden + 100% [odd]*.csv": HEADER,
    "nested/Kraków=1.csv": HEADER,
    "semicolons.csv": HEADER.replace(",", ";"),
    "quoted.csv": '"' + HEADER.replace(",", '","') + '"',
    "marked.csv": "\ufeff" + HEADER,
    "headless.csv": CSV_LINES[0],
    "blank_first.csv": "",
    "badly_quoted.csv": 'a,"b',
}


def generate_edge_case_tables(seed: int = 1, size: int = 400) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    choice = rng.choice

    def random_timestamp() -> datetime:
        """Return a timestamp, usually on the hour, near a year end, month end or DST gap."""
        day = choice(
            [
                datetime(2023, 12, 30),
                datetime(2024, 1, 31),
                *[datetime(2024, 3, 30)] * 2,
            ]
        )
        hours = choice(
            [0, 1, 2, 3, 24, 25, 26, 26.5, 27, 48, 50, 72, 74, 96, 24 * 7, 24 * 34]
        )
        return day + timedelta(hours=hours, microseconds=choice([0, 0, 0, 1]))

    def maybe_null(value):
        return None if rng.random() < 0.05 else value

    def random_parcel_id() -> str:
        regular_id = f"PKG-{rng.randrange(size // 3):06d}"
        return choice(
            ["PKG-000007"] * 7 + [regular_id] * 12 + ["pkg-000007", regular_id + "\n"]
        )

    def make_shipment() -> tuple:
        route_and_status = (
            choice(CITIES),
            choice(CITIES),
            choice(REGIONS),
            choice(STATUSES),
        )
        account_id = choice([7, rng.randrange(40), maybe_null(rng.randrange(40))])
        return (
            random_parcel_id(),
            *route_and_status,
            choice(WEIGHTS),
            choice(COSTS),
            maybe_null(random_timestamp()),
            account_id,
        )

    def make_scan(scan_id: int) -> tuple:
        scanned_at = random_timestamp()
        received_at = scanned_at + timedelta(
            hours=choice([0, 0, 1, 24, 24.001, 300, -5])
        )
        note = choice([None, f"note {scan_id}"])
        return (
            scan_id,
            maybe_null(random_parcel_id()),
            choice(CITIES),
            choice(STATUSES),
            maybe_null(scanned_at),
            received_at,
            note,
        )

    def make_correction(correction_id: int) -> tuple:
        operation = choice(
            ["upsert", "upsert", "upsert", "delete", "delete", "UPSERT", "review"]
        )
        return (correction_id, operation, random_timestamp(), *make_shipment())

    def make_surcharge_change(change_id: int) -> tuple:
        return (
            change_id,
            choice(REGIONS),
            choice([5.5, 5.5, 4.2, 0.0, -1.1, None]),
            random_timestamp(),
            random_timestamp(),
        )

    def make_intake(intake_id: int) -> tuple:
        grams = choice([5, 15, 25, 1005, 1015, 500, 700, 0, -25, 2**31 - 1, None])
        cents = maybe_null(choice([0, 1, -999]))
        return (
            intake_id,
            choice(CITIES),
            choice(CITIES),
            choice(STATUSES),
            grams,
            cents,
        )

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        rows = rows + rng.choices(rows, k=len(rows) // 10) + rows[:1] * (len(rows) // 4)
        rng.shuffle(rows)
        return rows

    lines = [
        (file_name, line_number, text)
        for file_name, first_line in CSV_FILES.items()
        for line_number, text in enumerate(
            [first_line, *rng.sample(CSV_LINES * 2, 40)], start=1
        )
    ]
    lines += [
        ("header_only.csv", 1, HEADER),
        ("cut.csv", 2, HEADER),
        ("cut.csv", 3, CSV_LINES[0]),
    ]
    rng.shuffle(lines)
    return {
        "shipping_history": add_duplicates([make_shipment() for _ in range(size)]),
        "parcel_scans": add_duplicates([make_scan(i) for i in range(2 * size)]),
        "shipping_corrections": add_duplicates(
            [make_correction(i) for i in range(size // 3)]
        ),
        "surcharge_changes": add_duplicates(
            [make_surcharge_change(i) for i in range(size // 2)]
        ),
        "parcel_intake": [make_intake(i**3) for i in range(size // 2)],
        "legacy_shipments": add_duplicates(
            [(f"PKG-{i}", choice(REGIONS), maybe_null(i - 5)) for i in range(size // 4)]
        ),
        "shipping_csv": lines,
        "city_list": [(city,) for city in LISTED_CITIES + LISTED_CITIES[:2]],
        "region_members": [
            *[
                (city, domain.WEST)
                for city in ("Paris", "Paris", "Kraków", "Unlisted", None)
            ],
            *[(city, domain.SOUTH) for city in ("Rome", "Kraków", "Nowhere", None)],
            *[("oslo", domain.NORTH), ("Oslo", "eu_west"), ("Ξάνθη", None)],
        ],
        "fuel_index": [
            *domain.STANDARD_SURCHARGES.items(),
            *[
                (domain.WEST, 6.1),
                ("EU_ISLES", 8.79),
                ("EU_ISLES", -0.01),
                ("EU_ISLES", None),
            ],
            *[("EU_UPLAND", None), ("EU_POLAR", 1.0), (None, 2.54)],
        ],
    }
