"""Generate small feeds with frequent edge cases: unusual whitespace, quoting, boundary values, duplicates and ties.

All names, addresses and malformed strings are synthetic test data.
"""

from __future__ import annotations

import random
from collections.abc import Sequence
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from martwright.sources.feeds import TABLE_SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
    "decimal(9,4)": pa.decimal128(9, 4),
    "struct<name:string>": pa.struct([("name", pa.string())]),
    "struct<price:string>": pa.struct([("price", pa.string())]),
}

WHITESPACE_PADDING = [
    " ",
    "  ",
    "\t",
    "\n",
    "\r\n",
    "\xa0",
    "\x85",
    "\N{EM SPACE}",
    "\N{IDEOGRAPHIC SPACE}",
]
EDGE_CASE_TEXTS = [
    *(
        None,
        None,
        "",
        "",
        " ",
        "\t\xa0",
        "nan",
        "None",
        "N/A",
        "null",
        "unknown",
        "Unknown",
    ),
    *(
        'say "hi"',
        '"',
        '""',
        '"quoted"',
        "a,b",
        "back\\slash",
        "ends\\",
        '\\"',
        "#hash",
        "it's",
        "100%",
        "a+b",
    ),
    *(
        "two\nlines",
        "carriage\rreturn",
        "both\r\nends",
        "\n",
        "\r",
        "nul\0byte",
        "\N{BYTE ORDER MARK}marked",
    ),
    *(
        "ไทย text",
        "émile d'été",
        "😀 smile",
        "\N{FULLWIDTH LATIN CAPITAL LETTER Z}",
        "-",
        "--a--",
        "long " * 300,
    ),
]
EDGE_CASE_NUMBERS = [
    *(
        "0",
        "-0",
        "-1",
        "+3",
        "2.0",
        "2.",
        ".5",
        "-.5",
        "2.5",
        "21",
        "100",
        "100.00004",
        "100.00005",
        "100.004",
    ),
    *(
        "0.004",
        "0.005",
        "-0.004",
        "-0.00004",
        "1.005",
        "007",
        "1e3",
        "1,250.00",
        "10%",
        "(5)",
        "1.2.3",
        ".",
        "1-2",
    ),
    *(
        "THB 12.5",
        "฿9.99",
        "2 pcs",
        "1 2",
        "four",
        "NaN",
        "Infinity",
        "๓",
        "3." + "0" * 45,
        "3." + "0" * 45 + "1",
    ),
    *(
        "2147483647",
        "2147483648",
        "-2147483649",
        "9999999999999999.99",
        "9999999999999999.995",
        "9" * 30,
        "9" * 50,
    ),
]
EDGE_CASE_DATES = [
    *(
        "2026-02-30",
        "31/04/2026",
        "29/02/2024",
        "29/02/2025",
        "0000-01-01",
        "0001-01-01",
        "9999-12-31",
        "1582-10-10",
    ),
    *(
        "2026-13-01",
        "00/01/2026",
        "13/13/2026",
        "26-01-02",
        "2026-001-02",
        "+2026-01-02",
        "12026-01-02",
        "45931",
    ),
    *(
        "2026/01-02",
        "01-02/2026",
        "2026-01-02 10:00:00",
        "12.11.2025",
        "July 4, 2026",
        "4-July-2026",
        "Abc 4, 2026",
    ),
    *("Jul  4, 2026", "Jul 4,2026", "๒๐๒๖-01-02", "2026-03-08", "2026-1-2\n"),
]
EDGE_CASE_TIMESTAMPS = [
    *(
        "2026-02-30 10:00:00",
        "2026-01-01 24:00:00",
        "2026-01-01 10:00:60",
        "2026-01-01 10:00",
        "2026-1-1 10:00:00",
    ),
    *(
        "2026-01-01",
        "2026-01-01 10:00:00Z",
        "2026-01-01 10:00:00.",
        "2026-01-01 10:00:00.1234567",
    ),
    *(
        "2026-01-01t10:00:00",
        "0000-01-01 00:00:00",
        "0001-01-01 00:00:00.5",
        "1969-12-31 23:59:59.5",
    ),
    "9999-12-31 23:59:59.999999",
]

DATES = [
    "2026-1-2",
    "2026-03-15",
    "2026/04/05",
    "02/01/2026",
    "3/5/2026",
    "25-12-2025",
    "12-25-2025",
    "05-05-2026",
]
DATES += ["Jul 4, 2026", "dEC 09, 2025", "14-May-2026", "1-feb-2026"]
# 2026-03-08 02:30 falls in the DST gap in the New York time zone, which some tests use.
TIMESTAMPS = [
    "2026-03-08 02:30:00",
    "2026-03-08T02:30:00.25",
    "2026-03-08 02:30:00.999999",
    "2026-03-08 02:30:01",
]
TIMESTAMPS += ["2025-11-02 01:30:00", "2026-01-31 23:59:59", "2026-06-01T00:00:00"]
NAMES = [
    "ann lee",
    "Ann  Lee",
    "ANN LEE",
    "ann lea",
    "an lee",
    "anne lee",
    "nan lee",
    "ánn lee",
    "bo",
    "b",
    "o",
]
NAMES += [
    "mary-jo o'neil",
    "สมชาย ใจดี",
    "สมชาย ใจด",
    "a😀b",
    "a😁b",
    "ab",
    "aaa",
    "aaaa",
]
EMAILS = [f"buyer{number}@shop.example" for number in range(40)] + [
    "BUYER1@shop.example"
]
PRODUCTS = [
    "usb-c hub",
    "USB-C  HUB",
    "portable ssd 1tb",
    "led-tv",
    "crêpe pan",
    "mug",
    "3m cable",
    "กาแฟhot",
]
PROVINCES = [
    "bkk",
    "Bangkok",
    "กรุงเทพฯ",
    "CHON BURI",
    "Rayong",
    "chiang mai",
    "Samut Prakan",
    "ilo'an",
]
PRICES = ["10", "10.00", "12.50", "11.25", "9.99", "1236.35", "125.00"]
CUSTOMER_IDS = [f"C{number:04d}" for number in range(30)]
PRODUCT_IDS = [f"P{number:03d}" for number in range(12)]

# Maps each column to (typical values, column-specific edge cases).
TEXT_POOLS: dict[str, tuple[Sequence, Sequence]] = {
    **dict.fromkeys(
        ("order_id", "sale_id", "transaction_id"),
        ([f"O{number}" for number in range(400)], ["O1"] * 30),
    ),
    **dict.fromkeys(("customer_name", "name", "store_name", "branch"), (NAMES, [])),
    **dict.fromkeys(("email", "customer_email"), (EMAILS, [])),
    **dict.fromkeys(("product", "product_name"), (PRODUCTS, [])),
    **dict.fromkeys(
        ("order_date", "sale_date", "signup_date"), (DATES, EDGE_CASE_DATES)
    ),
    **dict.fromkeys(
        ("order_datetime", "updated_at"), (TIMESTAMPS, EDGE_CASE_TIMESTAMPS)
    ),
    **dict.fromkeys(("quantity", "qty"), (["1", "2", "3", "20"], EDGE_CASE_NUMBERS)),
    **dict.fromkeys(("unit_price", "amount", "pricing"), (PRICES, EDGE_CASE_NUMBERS)),
    **dict.fromkeys(("is_promotion", "active_flag"), (["N", "N", "Y"], ["y"])),
    "discount_pct": (["0", "10", "12.5", "33.3333", "100"], EDGE_CASE_NUMBERS),
    "customer_id": (CUSTOMER_IDS, ["c0001", "C9999", "C12"]),
    "product_id": (PRODUCT_IDS, ["p001", "P999", "P1234"]),
    "category": (["kitchen", "Kitchen", "pc parts", "tv & audio"], []),
    "province": (PROVINCES, []),
    "region": (["east", "EAST", "central", None], []),
    "store_code": (["S1", "S2", "s1"], []),
    "segment": (["Family", "Premier"], []),
    "gender": (["m", "Male", "F", "female"], []),
    "payment_method": (
        ["Cash", "credit card", "BANK TRANSFER", "promptpay"],
        ["cc", "cod", "bank_transfer"],
    ),
    "sales_channel": (["Store", "online", "E-Commerce", "MARKETPLACE"], []),
    "status": (["paid", "PAID", "Completed", "completed", "pending"], []),
    "order_status": (["Completed", "done", "Processing", "cancel", "Returned"], []),
}
DECIMAL_PRICES = [Decimal(price) for price in PRICES]
TYPED_POOLS: dict[str, tuple[Sequence, Sequence]] = {
    "int": ([1, 2, 3, 20], [None, 0, -2, 21, 2**31 - 1, -(2**31)]),
    "decimal(18,2)": (
        DECIMAL_PRICES,
        [
            None,
            Decimal(0),
            Decimal("-0.05"),
            Decimal("9999999999999999.99"),
            Decimal("-7e8"),
        ],
    ),
    "decimal(9,4)": (
        [Decimal(0), Decimal("0.1"), Decimal("0.3333"), Decimal(10)],
        [
            None,
            Decimal("-0.05"),
            Decimal(100),
            Decimal("99999.9999"),
            Decimal("-99999.9999"),
        ],
    ),
    "timestamp_ntz": (
        [
            datetime(2026, 1, 3),
            datetime(2026, 1, 3, 0, 0, 0, 1),
            datetime(2026, 1, 17),
            datetime(2026, 3, 8, 2, 30),
        ],
        [
            None,
            None,
            datetime(1, 1, 1, 12),
            datetime(1969, 12, 31, 23, 59, 59, 5),
            datetime(9999, 12, 31, 12),
        ],
    ),
}

FEED_ROW_COUNTS = {
    "crm_customers": 90,
    "catalog_products": 60,
    "customer_master": 100,
    "product_master": 50,
    "store_master": 60,
}


def write_feed(folder: Path, name: str, rows: Sequence[dict]) -> None:
    """Write one feed as Parquet. Missing columns are null, and line numbers default to the input order."""
    schema = pa.schema(
        [(column, ARROW_TYPES[dtype]) for column, dtype in TABLE_SCHEMAS[name].items()]
    )
    numbered_rows = [
        {"line_no": line_no, **row} for line_no, row in enumerate(rows, start=1)
    ]
    pq.write_table(
        pa.Table.from_pylist(numbered_rows, schema),
        folder / f"{name}.parquet",
        row_group_size=200,
    )


def write_empty_feeds(folder: Path) -> str:
    """Write an empty Parquet file for every feed."""
    for name in TABLE_SCHEMAS:
        write_feed(folder, name, [])
    return str(folder)


def write_edge_case_feeds(
    folder: Path, seed: int = 1, default_row_count: int = 900
) -> str:
    """Write random data for every feed. Line numbers are sparse, partly negative, and independent of storage order and batch."""
    rng = random.Random(seed)
    for name, columns in TABLE_SCHEMAS.items():
        row_count = FEED_ROW_COUNTS.get(name, default_row_count)
        rows = [
            {
                column: _generate_value(rng, column, dtype)
                for column, dtype in columns.items()
            }
            for _ in range(row_count)
        ]
        rows += rng.sample(rows, row_count // 10)
        line_numbers = [
            -(2**63),
            2**63 - 1,
            *rng.sample(range(-(10**12), 10**15), len(rows) - 2),
        ]
        write_feed(
            folder,
            name,
            [
                {**row, next(iter(columns)): line_no}
                for row, line_no in zip(rows, line_numbers)
            ],
        )
    return str(folder)


def _generate_value(rng: random.Random, column: str, dtype: str) -> object:
    if dtype == "bigint":
        return None
    if column in ("batch_no", "export_no"):
        return rng.choice([-1, 2, 10])
    is_edge_case = rng.random() < 0.1
    if dtype in TYPED_POOLS:
        return rng.choice(TYPED_POOLS[dtype][is_edge_case])
    typical_values, edge_cases = TEXT_POOLS[column]
    text = rng.choice(
        [*edge_cases, *edge_cases, *EDGE_CASE_TEXTS] if is_edge_case else typical_values
    )
    if text and rng.random() < 0.1:
        text = (
            rng.choice(WHITESPACE_PADDING)
            + text
            + rng.choice(["", *WHITESPACE_PADDING])
        )
    if dtype == "string":
        return text
    return (
        None
        if is_edge_case and rng.random() < 0.3
        else {ARROW_TYPES[dtype].field(0).name: text}
    )
