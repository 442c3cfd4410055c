"""Synthetic test datasets with deliberately malformed text.

Values have low cardinality, so ties, duplicate keys, corrections, late-arriving rows and orphan
records are all common. Each source is skewed, with one hot key holding a third of its rows.
"""

from datetime import date, datetime
from decimal import Decimal
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from tillwater.model import ENTITIES, EXTRACT_CONTROL_COLUMNS, RUN_CONTROL_COLUMNS
from tillwater.sources.dataset import (
    LINE_COLUMNS,
    WATERMARK_FILE_COLUMNS,
    change_log_table_name,
)

EDGE_CASE_TEXTS = [
    *(
        "",
        " ",
        " padded ",
        "a,b",
        'say "hi"',
        '"',
        "back\\slash",
        "end\\",
        '\\"',
        "#1",
        "null",
    ),
    *("two\nlines", "cr\rlf\r\n", "\ttab", "é", "é", "￮", "😀", "it's"),
]

_TABLE_SCHEMAS = {entity.feed: entity.bronze_columns for entity in ENTITIES} | {
    **{change_log_table_name(entity): entity.log_columns for entity in ENTITIES},
    "landing_lines": LINE_COLUMNS,
    "evolving_lines": LINE_COLUMNS,
    "etl_control": EXTRACT_CONTROL_COLUMNS,
    "watermark_files": WATERMARK_FILE_COLUMNS,
    "run_control": RUN_CONTROL_COLUMNS,
}
_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(12,2)": pa.decimal128(12, 2),
}

_INGESTION_TIMES = [
    datetime(2025, month, day, 2) for month in (9, 10, 11) for day in (2, 20)
]
_INGESTION_TIMES += [datetime(2025, 10, 31, 23, 59, 59, 999999), datetime(2025, 11, 1)]
_TIMES = [
    datetime(2025, month, 1, 0, minute)
    for month in (8, 10, 11, 12)
    for minute in (0, 10)
]
_EDGE_CASE_TIMES = [
    *(datetime(1899, 5, 5), datetime(1900, 1, 1), datetime(2025, 3, 9, 2, 30)),
    *(
        datetime(2025, 10, 1, 0, 20, 0, 1),
        datetime(2026, 1, 1),
        datetime(2027, 6, 1, 0, 0, 0, 500),
    ),
    datetime(9999, 12, 31),
]
_AMOUNTS = [
    Decimal(text)
    for text in ("9.99", "9.99", "20.00", "0.00", "-5.00", "9999999999.99")
]
_KEYS = {
    "customer_id": [2**62, -1, 0, *range(1, 25)],
    "product_id": ["P1", "p1", "P1 ", "", *(f"P{i}" for i in range(2, 25))],
    "order_id": ["ORD-1000000000", "ord-1", "ORD-1 ", *(f"ORD-{i}" for i in range(70))],
    "payment_id": [f"T{i}" for i in range(90)],
    "shipment_event_id": [f"S{i}" for i in range(150)],
}
_VALUES = {
    "customer_name": ["Ana"] * 20 + EDGE_CASE_TEXTS,
    "email": [f"{n}@example.org" for n in "aAbcdefghijklmnéÉ"]
    + ["a@b", "a b@c.d", "a@b.c\n"],
    "phone": [None] * 8 + ["+0 1", "01", "(0)2", "none"],
    "city": ["Aston", "Aston", "aston ", "Birch"],
    "state": ["Ash", "Ash", None],
    "country": ["Arland", "Arland", "Borland"],
    "signup_date": [date(2024, 1, 1)] * 6 + [date(2026, 1, 1), date(2026, 1, 2)],
    "product_name": ["Pan"] * 10 + EDGE_CASE_TEXTS,
    "category": ["Kitchen", "kitchen", "Garden"],
    "price": _AMOUNTS,
    "currency": ["XTS"],
    "launch_date": [date(2024, 1, 1), date(1899, 12, 31)],
    "quantity": [1, 1, 1, 2, 3, 0, -1, 2**31 - 1],
    "order_status": ["PLACED", "SHIPPED", "shipped", "CANCELLED"],
    "amount": _AMOUNTS,
    "payment_mode": ["CARD", "CARD", "WALLET"],
    "payment_status": [
        "SUCCESS",
        "SUCCESS",
        "SUCCESS",
        "success",
        "FAILED",
        "REFUNDED",
    ],
    "status": ["PICKED_UP", "IN_TRANSIT", "DELIVERED", "DELIVERED "],
    "carrier": ["Swift", "Slow", "UNKNOWN", None],
}
_EDGE_CASE_CSV_FIELDS = [
    *(
        "",
        '""',
        " ",
        " 7 ",
        "+7",
        "-0",
        "1.005",
        "-1.005",
        "1e3",
        "0x10",
        "9" * 20,
        "seven",
    ),
    *(
        "2025-02-30",
        "2025-02-03",
        "2025-02-03T04:05:06.1234567",
        "2025-02-03 24:00:00",
        "3/2/25",
    ),
]


def write_table(path, columns, rows):
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns.items()])
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_dataset(folder, **tables):
    """Write a Parquet dataset from lists of dictionaries. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, columns in _TABLE_SCHEMAS.items():
        write_table(folder / f"{name}.parquet", columns, tables.get(name, []))
    return str(folder)


def generate_edge_case_tables(seed=0):
    rng = Random(seed)
    tables = {entity.feed: generate_edge_case_feed(entity, rng) for entity in ENTITIES}
    lines = [
        line for entity in ENTITIES for line in _generate_landing_lines(entity, rng)
    ]
    change_logs = {
        change_log_table_name(entity): _generate_change_log(entity, rng)
        for entity in ENTITIES
    }
    return (
        tables
        | change_logs
        | {"landing_lines": lines, "evolving_lines": lines}
        | _build_control_tables()
    )


def generate_edge_case_feed(entity, rng):
    def sample_value(column):
        if rng.random() < 0.02:
            return None
        if column in _KEYS:
            return (
                _KEYS[column][0] if rng.random() < 1 / 3 else rng.choice(_KEYS[column])
            )
        return rng.choice(_VALUES.get(column, 5 * _TIMES + _EDGE_CASE_TIMES))

    def sample_audit_fields():
        return {
            "_ingested_at": rng.choice(_INGESTION_TIMES),
            "_source_file": rng.choice("ab"),
        }

    row_count = 3 * len(_KEYS[entity.key])
    rows = [
        {name: sample_value(name) for name in entity.columns} | sample_audit_fields()
        for _ in range(row_count)
    ]
    duplicates = rng.choices(rows, k=row_count // 8)
    redelivered = [
        row | sample_audit_fields() for row in rng.choices(rows, k=row_count // 8)
    ]
    version_updates = [
        row | {entity.version: sample_value(entity.version)} for row in redelivered
    ]
    return rows + duplicates + redelivered + version_updates


def _generate_change_log(entity, rng):
    def build_entry(position, row):
        op = rng.choice([*["UPDATE"] * 5, "INSERT", "DELETE", "DELETE", "delete", None])
        return row | {
            "log_position": position,
            "op": op,
            "committed_at": rng.choice(_TIMES),
        }

    entries = [
        build_entry(*indexed_row)
        for indexed_row in enumerate(generate_edge_case_feed(entity, rng)[::4])
    ]
    return entries + entries[::5]


def _generate_landing_lines(entity, rng):
    columns = list(entity.columns)
    folder = f"landing/{entity.name}"
    headers = {
        f"{folder}/initial/first.csv": columns,
        f"{folder}/initial/shouting.csv": [name.upper() for name in columns],
        f"{folder}/initial/reversed.csv": columns[::-1],
        f"{folder}/incremental/plain.csv": columns,
        f"{folder}/incremental/_odd name+50%=[x]/ü.csv": columns,
        f"{folder}/incremental/narrow.csv": columns[:-1],
        f"{folder}/incremental/wide.csv": [*columns, "note", columns[0]],
        f"{folder}/incremental/headless.csv": None,
        f"elsewhere/{entity.name}.csv": columns,
    }
    files = {}
    for path, header in headers.items():
        body = [
            _format_csv_line(row, rng)
            for row in rng.sample(generate_edge_case_feed(entity, rng), 60)
        ]
        body += [
            "",
            "   ",
            ",".join(columns),
            body[0],
            body[1] + ",surplus",
            "#lonely",
            ",,",
        ]
        files[path] = dict(enumerate(body, start=2)) | (
            {1: ",".join(header)} if header else {}
        )
    files[f"{folder}/incremental/resent.csv"] = files[f"{folder}/incremental/plain.csv"]
    for timestamp in ("20251217235959_7", "20251218000000", "20251301000000"):
        files[f"{folder}/incremental/é_{timestamp}.csv"] = {
            1: ",".join(columns),
            2: "\t",
            3: timestamp,
        }
    files[f"{folder}/incremental/header-only.csv"] = {1: ",".join(columns)}
    return [
        {"file_path": path, "line_no": line_no, "line_text": text}
        for path, lines in files.items()
        for line_no, text in lines.items()
    ]


def _format_csv_line(row, rng):
    def format_field(value):
        if isinstance(value, str):
            text = " ".join(value.splitlines())
            return '"' + text.replace("\\", "\\\\").replace('"', '\\"') + '"'
        if rng.random() < 0.1:
            return rng.choice(_EDGE_CASE_CSV_FIELDS)
        return "" if value is None else str(value)

    return ",".join(
        format_field(value) for name, value in row.items() if not name.startswith("_")
    )


def _build_control_tables():
    early = datetime(2025, 10, 1)
    late = datetime(2025, 11, 1, 0, 10)
    rows_by_table = {
        "etl_control": [
            ("customers", "updated_at", None, None, True),
            ("products", "launch_date", early, "landing/products/incremental/", True),
            ("orders", "updated_at", late, "landing/orders/incremental/", True),
            ("orders", "order_date", early, "../outside", True),
            ("payments", "payment_ts", early, "landing/payments/other", True),
            ("shipments", "event_ts", None, "landing/shipments/incremental/", None),
            ("Orders", "updated_at", None, None, True),
        ],
        "watermark_files": [
            (
                "control/watermark/customers.json",
                '{"watermark": "2025-10-01T00:10:00"}',
            ),
            ("control/watermark/products.json", '{"watermark": "2025-10'),
            ("control/watermark/orders.json", '{"watermark": null}'),
            ("control/watermark/payments.json", '{"watermark": "soon"}'),
            ("backup/control/watermark/shipments.json", '{"watermark": "2025-01-01"}'),
        ],
        "run_control": [
            ("customers", "effective_from", late, "SUCCESS"),
            ("products", "updated_at", late, "FAILED"),
            ("orders", "updated_at", late, "SUCCESS"),
            ("orders", "updated_at", late, "SUCCESS"),
            ("orders", None, datetime(9999, 12, 31), "FAILED"),
            ("payments", "payment_ts", None, None),
            (None, None, early, None),
        ],
    }
    return {
        table: [
            dict(zip(_TABLE_SCHEMAS[table], values, strict=True)) for values in rows
        ]
        for table, rows in rows_by_table.items()
    }
