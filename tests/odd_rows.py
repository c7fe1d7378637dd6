"""Edge-case rows for each snapshot table. All rows, including the corrupted text, are synthetic test data."""

from datetime import date, datetime
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from starmart.schema import LINE_COLUMNS, LINE_HEADERS, LINEAGE_TYPES
from tests.support import DEFAULT_LINE, make_csv_text

TEXTS = [
    "",
    " ",
    "x",
    "X",
    " x ",
    "x\t",
    "x\u00a0",
    "\u00e9",
    "e\u0301",
    "\uff5e",
    "\U0001f600",
    'Rod 12" long, red',
    '"',
    '""',
    'back\\"slash\\',
    "two\nlines",
    "two\r\nlines",
    "lone\rreturn",
    "\n",
    "\ufeffmarked",
    "next\u0085line\u2028",
    "#hash",
    "nul\x00inside",
    "null",
    "long " * 4000,
]
NUMBERS = [
    " 7 ",
    "3.0",
    "1e3",
    "-4.25",
    ".5",
    "12.",
    "+3",
    "-0",
    "2147483647",
    "2147483648",
    "-2147483648",
    "0.30e1",
    "abc",
    "1,234",
    "NaN",
    "inf",
    "1d",
    "1_000",
    "1e999",
    "0x1F",
    "\uff11\uff12",
    "\t7",
    "7\n",
    ".",
    "-",
    "1e",
    " ",
    "",
]
TIMESTAMPS = [
    "2012-02-29",
    "2012-02-29 23:59:59",
    "2012-02-29 00:00:00.123456",
    "2013-03-10 02:30:00",
    "1969-12-31 23:59:59.5",
    "2013-02-29 00:00:00",
    "2012-02-29 24:00:00",
    "2012-02-29 10:11:60",
    "2012-02-29 10:11",
    "2012-02-29T10:11:12",
    "2012-02-29 00:00:00.1234567",
    "2012-02-29 00:00:00.",
    "2012-2-9",
    " 2012-02-29",
    "2012-02-29\n",
    "29/02/2012",
    "0000-01-01",
    "0001-01-02",
    "1582-10-10 01:02:03",
    "9999-12-30",
    "2012",
    "",
]
LARGE_IDS = [2**63 - 1, 2**63, f"{2**53 + 1}.0"]
FULL_HEADERS = (*LINE_HEADERS, *LINEAGE_TYPES)


def bronze_lines() -> list[dict]:
    overrides = [
        *(
            {"customer_id": text, "product_id": text, "order_id": text, "city": text}
            for text in TEXTS
        ),
        *(
            {
                "customer_name": text,
                "product_name": text,
                "region": text,
                "ship_mode": text,
            }
            for text in TEXTS[1:]
        ),
        *(
            {"product_id": f"BLANK-{i}", "product_name": name}
            for i, name in enumerate(["", "  ", None] * 2)
        ),
        *(
            {"product_id": f"CHAIN-{i * 7 % 40}", "product_name": f"link {i + j}"}
            for i in range(40)
            for j in (0, 1)
        ),
        *(
            {"customer_id": "ASTRAL", "customer_name": name}
            for name in ("\U0001f600", "\uff5e", None)
        ),
        *(
            {"sales": x, "profit": x, "discount": x, "shipping_cost": x}
            for x in (nan, nan, inf, -inf, 0.0, -0.0, None)
        ),
        *(
            {"order_id": f"HALF{x}", "sales": x, "profit": x}
            for x in (0.125, -0.125, 0.375, 0.004)
        ),
        *(
            {"order_date": date(2015, 5, 5), "discount": x, "sub_category": "new"}
            for x in (nan, inf, None, 7.0)
        ),
        *(
            {"city": city, "state": state}
            for city, state in [
                (None, "x"),
                ("x", None),
                ("", "x"),
                ("a|b", "c"),
                ("a", "b|c"),
            ]
        ),
        *(
            {"order_date": day}
            for day in (date(2007, 12, 31), date(2016, 1, 1), date(2018, 1, 1), None)
        ),
        *(
            {
                "customer_id": "BACK",
                "order_date": date(2012, 1, day),
                "customer_name": name,
                "segment": None,
            }
            for day, name in enumerate([None, "a", "a", "b", None, "a"], start=1)
        ),
        *(
            {
                "customer_id": "LATE",
                "customer_name": name,
                "batch_id": None,
                "arrival_time": timestamp,
            }
            for name, timestamp in [
                ("a", None),
                ("b", datetime(2014, 1, 1)),
                ("c", datetime(2015, 9, 30, 23, 59, 59)),
            ]
        ),
        *({"batch_id": batch_id} for batch_id in (-(2**63), 0, 2**40)),
        {"customer_id": "UNTIMED", "arrival_time": None},
        {"product_id": "SPACED", "category": " two  spaces\u00a0\t"},
        *[{"quantity": 2**31 - 1}] * 3,
    ]
    return [*(DEFAULT_LINE | override for override in overrides), {}, {}]


def source_extract() -> list[dict]:
    overrides = [
        *({"product_name": text, "order_id": text, "year": text} for text in TEXTS),
        *({"sales": text, "quantity": text} for text in NUMBERS),
        *({"order_date": text} for text in TIMESTAMPS),
        dict.fromkeys(LINE_COLUMNS),
    ]
    string_defaults = {name: str(value) for name, value in DEFAULT_LINE.items()}
    return [
        string_defaults | override | {"row_no": 10**9 + i}
        for i, override in enumerate(overrides)
    ]


def landing_files() -> list[dict]:
    batch_csv = make_csv_text(
        {"batch_id": 77},
        {"batch_id": 77},
        {"batch_id": "", "arrival_time": ""},
        headers=FULL_HEADERS,
    )
    contents = {
        "texts.csv": make_csv_text(
            *({"order_id": text, "customer_id": text, "market": text} for text in TEXTS)
        ),
        "numbers.csv": make_csv_text(
            *({"sales": x, "year": x, "batch_id": x} for x in NUMBERS),
            headers=FULL_HEADERS,
        ),
        "moments.csv": make_csv_text(
            *({"order_date": x, "arrival_time": x} for x in TIMESTAMPS),
            headers=FULL_HEADERS,
        ),
        "large_ids.csv": make_csv_text(
            *({"batch_id": x} for x in LARGE_IDS), headers=FULL_HEADERS
        ),
        "crlf.csv": make_csv_text({}, {"market": "a\r\nb"}, line_end="\r\n"),
        "reversed.csv": make_csv_text(
            {},
            headers=[
                "Extra, quoted",
                *(f"\t{name.upper()} " for name in LINE_HEADERS[::-1]),
            ],
        ),
        "number_only.csv": make_csv_text({}, headers=[*LINE_HEADERS, "batch_id"]),
        "ragged.csv": "\n\n"
        + make_csv_text({})
        + '\n \n""\n,\nO-9,2012-01-01\n'
        + "x," * 30
        + "x",
        "header_only.csv": make_csv_text().rstrip(),
        "repeated.csv": make_csv_text({}, headers=[*LINE_HEADERS, "note", "NOTE"]),
        "lacking.csv": make_csv_text({}, headers=LINE_HEADERS[1:-1]),
        "empty.csv": "",
        "empty_again.csv": "",
        "blank.csv": "\n\n",
        "_hidden ../odd:name%20.txt": make_csv_text({}),
        "caf\u00e9@[1]*+{a,b}?.csv": make_csv_text({}),
        "numbered.csv": batch_csv,
    }
    modified_at = datetime(2013, 5, 6, 7, 8, 9, 123456)
    return [
        *(
            {"file_name": name, "modified_at": modified_at, "content": text}
            for name, text in contents.items()
        ),
        {
            "file_name": "a_resent.csv",
            "modified_at": datetime(2014, 1, 1),
            "content": batch_csv,
        },
    ]


def stored_customers() -> list[dict]:
    rows = [
        (None, "b", 1),
        (None, None, 2),
        ("x", None, 3),
        ("x", "same", 5),
        ("x", "same", 4),
        ("", "empty", 6),
    ]
    return [
        {
            "customer_id": key,
            "customer_name": name,
            "customer_type": "Retail",
            "created_date": date(2013, 1, day),
        }
        for key, name, day in rows
    ]


def stored_products() -> list[dict]:
    rows = [
        (None, "a"),
        ("X", None),
        ("", ""),
        ("STORED-ONLY", "link 40"),
        ("STORED-ONLY", None),
    ]
    return [
        {"product_id": key, "product_name": name, "product_category_code": "outdated"}
        for key, name in rows
    ]


def stored_orders() -> list[dict]:
    rows = [(None, "Odd"), ("x", None), ("x", "Urgent"), ("", "")]
    return [
        {"order_id": key, "order_priority": priority, "order_type": "Standard"}
        for key, priority in rows
    ]


def stored_locations() -> list[dict]:
    rows = [
        (None, "x", "b", -5),
        ("x", None, None, -5),
        ("x", None, "a", -5),
        ("", "x", "a", 2**63 - 1),
    ]
    return [
        {
            "city": city,
            "state": state,
            "country": "Land",
            "region": region,
            "location_key": key,
        }
        for city, state, region, key in rows
    ]


def warehouse_fact() -> list[dict]:
    overrides = [
        *(
            {"date_key": key, "sales_amount": 1.125}
            for key in (20130229, 20101231, 20110101, 20151231, 20160101)
        ),
        *(
            {
                "date_key": 20120229,
                "sales_amount": x,
                "profit_amount": x,
                "shipping_cost": x,
            }
            for x in (nan, inf)
        ),
        *(
            {
                "order_id": text,
                "customer_id": text,
                "product_id": text,
                "city": text,
                "state": None,
            }
            for text in TEXTS
        ),
    ]
    return [*(DEFAULT_LINE | override for override in overrides), {}, {}]


EDGE_CASE_ROWS = {
    "source_extract.parquet": source_extract,
    "landing_files.parquet": landing_files,
    "bronze_lines.parquet": bronze_lines,
    "stored_customers.parquet": stored_customers,
    "stored_products.parquet": stored_products,
    "stored_orders.parquet": stored_orders,
    "stored_locations.parquet": stored_locations,
    "warehouse_fact.parquet": warehouse_fact,
}


def write_edge_case_snapshot(sample_dir: Path, output_dir: Path) -> None:
    """Copy the snapshot in ``sample_dir`` to ``output_dir``, appending the edge-case rows."""
    for name, make_rows in EDGE_CASE_ROWS.items():
        table = pq.read_table(sample_dir / name)
        pq.write_table(
            pa.concat_tables([table, pa.Table.from_pylist(make_rows(), table.schema)]),
            output_dir / name,
        )


def write_empty_snapshot(sample_dir: Path, output_dir: Path) -> None:
    """Write empty tables to ``output_dir`` using the schemas of the snapshot in ``sample_dir``."""
    for name in EDGE_CASE_ROWS:
        pq.write_table(
            pq.read_schema(sample_dir / name).empty_table(), output_dir / name
        )
