"""Generate small tables full of edge cases: nulls, blanks, ties, extreme values and skewed keys.

All data, including the deliberately malformed text, is synthetic.
"""

import csv
import io
import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

from tests.support import append_parquet, make_order_line
from tillroll.schemas import CATALOG_FILE_SCHEMA, SALES_COLUMNS, TABLE_SCHEMAS

_BLANKS = [None, "", "  "]
_EDGE_CASE_DATES = [
    *_BLANKS,
    *(
        "2017-02-30",
        "03/25/2017",
        "2017-1-5",
        "2017",
        " 2017-01-01",
        "0000-01-01",
        "pending",
    ),
    *(
        "2017-12-31 23:59:59",
        "2017-01-01T00:00:00",
        "2016-02-29x",
        "2018-01-01",
        "1500-06-01",
    ),
]
_EDGE_CASE_AMOUNTS = [
    None,
    0,
    500,
    1000,
    "1000.0001",
    "1.005",
    "-1.005",
    "0.0001",
    "9876543210987.6543",
]
_EDGE_CASE_NUMBERS = [
    *_BLANKS,
    *(
        " 7 ",
        "+3",
        "-0",
        "007",
        "2.5",
        "5.",
        ".5",
        "1e2",
        "1E-2",
        "0.00005",
        "-0.00005",
        "1e30",
    ),
    *("9223372036854775807", "9223372036854775808", "99999999999999.99995", "9.99995"),
    *(
        "$12",
        "12,50",
        "20%",
        "1 2",
        "7\n",
        "\t7",
        "NaN",
        "Infinity",
        "1d",
        "0x10",
        "e5",
        "-",
        ".",
    ),
]
_TITLES = [*_BLANKS, "NA", "Alder", "alder", "Alder ", "Birch, Ltd.", 'Cedar "Select"']
_TITLES += ["Élan", "🌲"]
_DESCRIPTIONS = [*_BLANKS, "NA", 'a "b", c', "two\nlines\n", "\n\nx", "back\\", '\\"']
_DESCRIPTIONS += ["#1", " pad "]
_UNICODE_VARIANTS = ["Zoë", "Zoe\N{COMBINING DIAERESIS}"]
_FILE_IDS = [-(2**63), -5, 0, 2, 10, 2**62]
_RATINGS = [
    None,
    math.nan,
    0.0,
    -1.0,
    3.5,
    3.9,
    4.0,
    4.1,
    4.2,
    4.5,
    4.7,
    4.9,
    5.0,
    45.0,
]
_PRICES = [None, -1, 0, 500, 1000, 1001, 1500, 2000, 2001, 5001, 9_999_999_999, 2**62]


def write_odd_tables(folder: Path, seed: int = 0) -> None:
    """Write all six edge-case tables to `folder`, each as three Parquet files."""
    rng = random.Random(seed)
    lines = [_random_order_line(rng) for _ in range(800)]
    lines += [
        row | {"loaded_at": _random_arrival_time(rng)}
        for row in rng.choices(lines, k=100)
    ]
    lines += [make_order_line(row_id=7)] * 450
    changes = [_random_change(rng, change_id) for change_id in range(-20, 300)]
    tables = {
        "order_lines": lines,
        "order_line_changes": changes + rng.choices(changes, k=60),
        "order_line_staging": [
            _random_export_row(rng, line_no) for line_no in range(400)
        ],
        "product_listings": [
            _random_listing(rng) | {"src_order": 3 * i - 50} for i in range(600)
        ],
        "product_updates": [
            _random_product_update(rng, update_id) for update_id in range(300)
        ],
        "product_files": [_random_catalog_file(rng, file_id) for file_id in _FILE_IDS],
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        for part in range(3):
            append_parquet(folder, name, rows[part::3])


def write_null_tables(folder: Path) -> None:
    """Write tables in which every nullable column is null."""
    now = datetime(2018, 1, 1)
    header = ",".join(CATALOG_FILE_SCHEMA.names)
    for name in TABLE_SCHEMAS:
        id_cols = ("change_id", "line_no", "src_order", "update_id", "file_id")
        required = {
            "loaded_at": now,
            "file_name": "a.csv",
            "content": f"{header}\n,,,,,,,,\n",
        }
        append_parquet(
            folder, name, [dict.fromkeys(id_cols, i) | required for i in range(3)]
        )


def write_empty_tables(folder: Path) -> None:
    for name in TABLE_SCHEMAS:
        append_parquet(folder, name, [])


def _maybe_edge_case(rng: random.Random, default: object, edge_cases: list) -> object:
    return rng.choice(edge_cases) if rng.random() < 0.15 else default


def _random_arrival_time(rng: random.Random) -> datetime:
    return datetime(2017, 3, 1) + timedelta(minutes=rng.randrange(60 * 24 * 30))


def _random_order_line(rng: random.Random) -> dict:
    day = date(2015, 1, 1) + timedelta(days=rng.randrange(4 * 365))
    product = rng.randrange(40)
    customer = rng.randrange(60)
    row = {
        "row_id": _maybe_edge_case(rng, rng.randrange(600), [None]),
        "order_id": _maybe_edge_case(
            rng, f"O{rng.randrange(120)}", [*_BLANKS, "O1", "O2", "o1"]
        ),
        "order_date": _maybe_edge_case(rng, day.isoformat(), _EDGE_CASE_DATES),
        "customer_id": _maybe_edge_case(rng, f"C{customer}", [*_BLANKS, "\t"]),
        "customer_name": _maybe_edge_case(
            rng, f"Name {customer}", [*_BLANKS, *_UNICODE_VARIANTS]
        ),
        "segment": _maybe_edge_case(rng, "Household", [*_BLANKS, "Business"]),
        "region": _maybe_edge_case(
            rng, rng.choice(["West", "East"]), [*_BLANKS, "west", "West "]
        ),
        "product_id": _maybe_edge_case(
            rng, f"P{product}", [*_BLANKS, "\N{FULLWIDTH TILDE}", "🌲"]
        ),
        "product_name": f"Item {product + (product % 5 > 0 and rng.random() < 0.2)}",
        "category": _maybe_edge_case(
            rng, rng.choice(["Technology", "Workspace"]), [*_BLANKS, "TECHNOLOGY"]
        ),
        "sub_category": _maybe_edge_case(
            rng, rng.choice(["Phones", "Desks", "Pens", "Éclairs"]), _BLANKS
        ),
        "sales": _maybe_edge_case(
            rng, rng.randrange(-50_000, 900_000) / 1000, _EDGE_CASE_AMOUNTS
        ),
        "quantity": _maybe_edge_case(rng, rng.randrange(1, 9), [None, 0, -3, 10**15]),
        "discount": _maybe_edge_case(
            rng, rng.choice([0, 0.1, 0.2, 0.5]), [None, -0.1, 1, 1.5]
        ),
        "profit": _maybe_edge_case(
            rng, rng.randrange(-90_000, 90_000) / 1000, _EDGE_CASE_AMOUNTS[:-1]
        ),
        "loaded_at": datetime(day.year, day.month, day.day)
        + timedelta(hours=rng.randrange(300)),
    }
    if not (row["product_id"] or "").startswith("P") or rng.random() < 0.1:
        row["product_name"] = rng.choice(_BLANKS)
    return row


def _random_change(rng: random.Random, change_id: int) -> dict:
    op = _maybe_edge_case(
        rng, rng.choice(["upsert", "upsert", "delete"]), [None, "UPSERT", "hold"]
    )
    row_id = _maybe_edge_case(rng, rng.randrange(450, 650), [None, 500])
    return _random_order_line(rng) | {
        "change_id": change_id,
        "op": op,
        "row_id": row_id,
    }


def _random_export_row(rng: random.Random, line_no: int) -> dict:
    if line_no % 150 == 0:
        return {name: name for name in SALES_COLUMNS} | {"line_no": line_no}
    row = {
        name: None if value is None else str(value)
        for name, value in _random_order_line(rng).items()
    }
    for name in ("row_id", "sales", "quantity", "discount", "profit"):
        row[name] = _maybe_edge_case(rng, row[name], _EDGE_CASE_NUMBERS)
    return row | {"line_no": line_no}


def _random_listing(rng: random.Random) -> dict:
    return {
        "product_id": rng.choice(
            [1, rng.randrange(250), _maybe_edge_case(rng, rng.randrange(250), [None])]
        ),
        "title": rng.choice(_TITLES),
        "description": rng.choice(_DESCRIPTIONS),
        "rating": rng.choice(_RATINGS),
        "ratings_count": rng.choice([None, 0, 5, 5, 120]),
        "initial_price": rng.choice(_PRICES),
        "in_stock": rng.choice([None, True, False]),
        "category": _maybe_edge_case(
            rng, rng.choice(["bags", "hats"]), [*_BLANKS, "Bags", "rare"]
        ),
        "listed_on": rng.choice(
            [None, date(2016, 2, 29), date(2018, 6, 30), date(2018, 7, 1)]
        ),
    }


def _random_product_update(rng: random.Random, update_id: int) -> dict:
    scraped_at = rng.choice([None, datetime(2019, 2, 1), datetime(2019, 2, 2)])
    return _random_listing(rng) | {"update_id": update_id, "scraped_at": scraped_at}


def _random_catalog_file(rng: random.Random, file_id: int) -> dict:
    line_sep = rng.choice(["\n", "\r\n"])
    buffer = io.StringIO()
    buffer.write(",".join(CATALOG_FILE_SCHEMA.names) + line_sep)
    tokens = [
        "NA",
        "N/A",
        "NULL",
        "null",
        "NaN",
        "None",
        "none",
        "1.2k",
        "TRUE",
        "4e0",
        "+12",
    ]
    for _ in range(0 if file_id == 0 else 80):
        fields = [
            "NaN" if value != value else value
            for value in _random_listing(rng).values()
        ]
        fields = [_maybe_edge_case(rng, value, tokens) for value in fields]
        fields = _maybe_edge_case(
            rng, fields, [fields[:2], fields[:6], [*fields, "surplus"]]
        )
        quoting = _maybe_edge_case(rng, csv.QUOTE_MINIMAL, [csv.QUOTE_ALL])
        csv.writer(buffer, lineterminator=line_sep, quoting=quoting).writerow(fields)
        buffer.write(_maybe_edge_case(rng, "", [line_sep]))
    content = buffer.getvalue()
    content = rng.choice([content, content.removesuffix(line_sep)])
    file_name = rng.choice(["same.csv", "../_up.csv"])
    return {"file_id": file_id, "file_name": file_name, "content": content}
