"""Generate a small customer warehouse with dirty, conflicting and skewed data.

All names, addresses and malformed CSV lines are synthetic. Values come from small pools, so ties,
duplicates, overlaps and nulls are common. One hot key accounts for about a third of every table.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

HOT_KEY = 7
NAMES = [
    None,
    "",
    "unknown",
    "Ann Lee",
    "ann  LEE ",
    "Zoë",
    "Zoë",
    'Bo "B"',
    "\U0001f33f",
]
ADDRESSES = [
    None,
    "",
    "1 Elm St, Oslo",
    "1 elm\tst,  oslo ",
    "Bergen",
    "2 Ash\nRd, Flat 1, Tromsø",
]
ADDRESSES += ["3 Oak Way,", "4 Back\\slash, Ａ"]

# Boundary dates: those used by the plans, plus adjacent days.
DAYS = [
    date.fromisoformat(day)
    for day in (
        "2019-12-02 2020-01-01 2020-01-31 2020-02-01 2021-07-15 2022-05-31 2022-06-01 2022-12-31 "
        "2023-01-01 2023-01-02 2023-06-01 2023-06-02 2024-01-01 2024-02-29 2024-03-01 2024-03-10 "
        "2024-05-31 2024-06-01 2024-06-02"
    ).split()
]
ARRIVAL_DAYS = [date(2024, 6, 1), date(2024, 6, 2), date(2024, 6, 30), date(2024, 8, 1)]
MINUTES = [0, 0, 30, 60, 61, 150, 180, 1439]

CSV_HEADERS = {
    "a.csv": "CustomerID,Name,Address",
    "B 2+%.csv": 'Address,"CustomerID",Name',
    "c.csv": "Score,CustomerID,,Name,Address,OptIn",
    "d.csv": "CustomerID,Name,Addr",
    "e.csv": "CustomerID,Name,Name,Address",
    "f.csv": 'CustomerID,"Name,Address',
    "g.csv": None,
    "h.csv": "",
    "i.csv": "Name,Address,CustomerID",
}
CSV_FIELDS = {
    "CustomerID": [
        "7",
        "7",
        "7",
        "3",
        "007",
        '"5"',
        "99",
        "",
        '""',
        "-4",
        " 6",
        "1" * 19,
        "٣",
    ],
    "Score": ["1", "-2.5", ""],
    "OptIn": ["true", "FALSE", ""],
    "": [""],
}
CSV_TEXTS = ["Ann", " Bo ", "", '""', '"1, ""A"" St"', "a\\", "é\r", '""""'] * 3
CSV_TEXTS += ['"open', 'mid"dle', '"a"b']

KEY = pa.int64()
TEXT = pa.string()
DAY = pa.date32()
MOMENT = pa.timestamp("us")


def write(output_dir, seed, size=150):
    for name, arrow_table in tables(seed, size).items():
        pq.write_table(arrow_table, f"{output_dir}/{name}.parquet")


def tables(seed, size=150):
    rng = random.Random(seed)

    def choice_column(dtype, *pool):
        return dtype, lambda: rng.choice(pool)

    def key_column(null_keys=(None,)):
        other_keys = [*null_keys, *rng.sample(range(1, 60), 40), 4_000_000_001]
        return KEY, lambda: HOT_KEY if rng.random() < 1 / 3 else rng.choice(other_keys)

    def timestamp_column(days):
        def generate():
            midnight = datetime.combine(rng.choice(days), datetime.min.time())
            return midnight + timedelta(minutes=rng.choice(MINUTES))

        return MOMENT, generate

    def build_table(n_rows, id_column=None, copies=True, **columns):
        rows = [
            {name: generate() for name, (_, generate) in columns.items()}
            for _ in range(n_rows)
        ]
        fields = [(name, dtype) for name, (dtype, _) in columns.items()]
        if id_column:
            row_ids = rng.sample(range(1, 3 * n_rows + 1), n_rows)
            rows = [{id_column: row_id, **row} for row_id, row in zip(row_ids, rows)]
            fields.insert(0, (id_column, KEY))
        rows += rng.sample(rows, n_rows // 8) if copies else []
        return pa.Table.from_pylist(rows, pa.schema(fields))

    name = choice_column(TEXT, *NAMES, *["Ann Lee"] * 6)
    address = choice_column(TEXT, *ADDRESSES, *["Bergen"] * 5)
    customer_columns = {"name": name, "address": address}
    validity_columns = {
        "start_date": choice_column(DAY, None, *DAYS),
        "end_date": choice_column(DAY, *[None] * 6, date(2099, 12, 31), *DAYS),
        "is_current": choice_column(pa.bool_(), None, True, True, False, False, False),
    }
    account_columns = {
        "account_code": choice_column(TEXT, None, "1", "1", "01", "B2", "b2"),
        "tier": choice_column(TEXT, None, "", *["gold"] * 8),
        "credit_limit": choice_column(
            pa.decimal128(12, 2), None, *[Decimal("10.50")] * 8
        ),
        "paperless": choice_column(pa.bool_(), None, *[True] * 8),
        "renewal_on": choice_column(DAY, DAYS[0], *[None] * 8),
    }
    address_columns = {"current_address": address, "previous_address": address}
    no_duplicates = {"copies": False}
    return {
        "customer_scd2": build_table(
            size, customer_id=key_column(), **customer_columns, **validity_columns
        ),
        "customer_scd3": build_table(
            size // 4, customer_id=key_column(), name=name, **address_columns
        ),
        "customer_scd4_current": build_table(
            size // 4, customer_id=key_column(), **customer_columns
        ),
        "customer_scd4_history": build_table(
            size,
            customer_id=key_column(null_keys=()),
            **customer_columns,
            modify_on=choice_column(DAY, *DAYS),
        ),
        "customer_batch": build_table(
            size // 2,
            "row_no",
            **no_duplicates,
            customerid=key_column([None] * 3),
            **customer_columns,
            channel=name,
        ),
        "customer_feed": build_table(
            2 * size,
            "change_id",
            customerid=key_column(),
            **customer_columns,
            changed_at=choice_column(
                MOMENT,
                None,
                *(timestamp_column(DAYS[8:] + ARRIVAL_DAYS)[1]() for _ in range(40)),
            ),
            received_at=timestamp_column(ARRIVAL_DAYS),
            channel=choice_column(TEXT, None, "", "web", "Web"),
        ),
        "customer_extracts": build_table(
            size,
            extract_date=choice_column(DAY, *ARRIVAL_DAYS),
            customerid=key_column(),
            **customer_columns,
        ),
        "customer_requests": build_table(
            size // 2,
            "request_id",
            **no_duplicates,
            kind=choice_column(TEXT, "close", "erase", "Close", *["merge"] * 9),
            customer_id=key_column(),
            target_id=key_column(),
            requested_on=choice_column(DAY, *DAYS),
        ),
        "shipments": build_table(
            2 * size,
            "shipment_id",
            **no_duplicates,
            customer_id=key_column(),
            shipped_at=timestamp_column(DAYS + ARRIVAL_DAYS),
            amount_cents=choice_column(KEY, None, -250, 0, 100, 1999),
        ),
        "account_scd2": build_table(
            size, customer_id=key_column(), **account_columns, **validity_columns
        ),
        "account_batch": build_table(
            size,
            "row_no",
            **no_duplicates,
            customerid=key_column(),
            **account_columns,
            billing_cycle=choice_column(TEXT, None, "m"),
        ),
        "customer_csv_lines": _generate_csv_lines(rng, size // 6),
    }


def _generate_csv_lines(rng, lines_per_file):
    rows = []
    for file_name, header in CSV_HEADERS.items() if lines_per_file else ():
        column_names = (header or "CustomerID,Name,Address").replace('"', "").split(",")
        lines = [header, "CustomerID,Name,Address", ""]
        for _ in range(lines_per_file):
            fields = [
                rng.choice(CSV_FIELDS.get(name, CSV_TEXTS)) for name in column_names
            ]
            lines.append(
                ",".join(rng.choice([*[fields] * 10, fields[1:], [*fields, ""]]))
            )
        for line_no, line in enumerate(lines, 1):
            if line is not None:
                rows.append((len(rows), file_name, line_no, line))
    rng.shuffle(rows)
    schema = pa.schema(
        {"line_id": KEY, "file_name": TEXT, "line_no": KEY, "line_text": TEXT}
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
