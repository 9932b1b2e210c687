"""Generate a small synthetic test dataset with many edge cases.

Values have low cardinality, so ties, duplicates, nulls and boundary values are common. Each table has a hot key
holding a third of its rows, and the parent hierarchy contains a long chain and several cycles.
"""

import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

ID = pa.int64()
TEXT = pa.string()
MONEY = pa.decimal128(18, 2)
TIME = pa.timestamp("us")
COLUMNS = {
    "customers": {
        "CustomerId": ID,
        "CustomerName": TEXT,
        "Email": TEXT,
        "Segment": TEXT,
        "Territory": TEXT,
        "CreditLimit": MONEY,
        "ParentCustomerId": ID,
        "Notes": TEXT,
        "ModifiedDate": TIME,
    },
    "orders": {
        "OrderId": ID,
        "CustomerId": ID,
        "OrderDate": pa.date32(),
        "TotalAmount": MONEY,
        "Status": TEXT,
        "Channel": TEXT,
        "Remarks": TEXT,
        "ModifiedDate": TIME,
    },
    "order_lines": {
        "OrderId": ID,
        "LineNumber": pa.int32(),
        "ProductId": ID,
        "Quantity": pa.int32(),
        "UnitPrice": MONEY,
        "RowVersion": pa.binary(),
    },
    "products": {
        "ProductId": ID,
        "ProductName": TEXT,
        "Category": TEXT,
        "ListPrice": MONEY,
        "WeightKg": pa.float64(),
        "Discontinued": pa.bool_(),
        "Details": TEXT,
        "ModifiedDate": TIME,
    },
    "balances": {
        "CustomerId": ID,
        "Balance": MONEY,
        "OnHold": pa.bool_(),
        "ChangeSeq": ID,
    },
}
KEY_WIDTHS = {"customers": 1, "orders": 1, "order_lines": 2, "products": 1}

MICROSECOND = timedelta(microseconds=1)
BOUNDARY_TIMESTAMPS = [
    datetime(2024, month, day)
    for month, day in [(1, 1), (4, 1), (7, 1), (10, 1), (10, 2), (12, 1), (12, 31)]
]
# 02:30 on 10 March 2024 falls in the daylight saving time gap in US time zones.
TIMESTAMPS = [
    boundary + offset * MICROSECOND
    for boundary in BOUNDARY_TIMESTAMPS
    for offset in (-1, 0, 1)
] + [datetime(2024, 3, 10, 2, 30)]
POLL_TIMESTAMPS = (
    BOUNDARY_TIMESTAMPS
    + [boundary - MICROSECOND for boundary in BOUNDARY_TIMESTAMPS[1:]]
    + [datetime(2024, 2, day, 6) for day in range(1, 9)]
)
DATES = [
    None,
    date(1900, 1, 1),
    date(2042, 3, 5),
    date(2024, 8, 31),
    date(2024, 9, 1),
    date(2024, 10, 7),
]
DATES += [date(2024, 10, 8), *(timestamp.date() for timestamp in TIMESTAMPS)]
TEXTS = [
    None,
    "",
    " ",
    "NULL",
    "a",
    "A",
    "a ",
    "é",
    "é",
    "～",
    "\U0001f600",
    'tab\t"quote"\n',
]
AMOUNTS = [
    None,
    *map(Decimal, ["0.00", "0.01", "-5.50", "10.00", "20.00", "9999999999999999.99"]),
]
# IDs exceed 2^53, so casting them to double would lose precision and cause collisions.
FIRST_ID = 2**60
CUSTOMER_COUNT = 60
PARENTS = {
    **{child: child - 1 for child in range(1, 24)},
    **{24: 24, 25: 24, 26: 27, 27: 26},
    **{child: 28 + (child - 27) % 7 for child in range(28, 35)},
    **{child: child - 1 for child in range(35, 44)},
    **{44: 999, 45: 44, 46: 3, 47: 3, 48: 30},
}


def write_edge_case_data(
    output_dir: Path, seed: int = 0, bronze_rows: int = 900
) -> str:
    """Write the dataset and return its path. With `bronze_rows=0`, bronze tables are empty but sources are not."""
    rng = random.Random(seed)
    generators = _build_row_generators(rng)
    for name, columns in COLUMNS.items():
        raw_rows = [generators[name]() for _ in range(bronze_rows)]
        raw_rows += raw_rows[:1] * (bronze_rows // 5) + raw_rows[: bronze_rows // 10]
        if name != "products":
            rows = [(*row, rng.choice(POLL_TIMESTAMPS)) for row in raw_rows]
            _write(
                output_dir / f"bronze_{name}.parquet",
                columns | {"polled_at": TIME},
                rows,
            )
        if name in KEY_WIDTHS:
            sorted_rows = sorted(
                (row for row in raw_rows if row[-1] is not None),
                key=lambda row: row[-1],
            )
            rows_by_key = {
                row[: KEY_WIDTHS[name]]: row
                for row in sorted_rows + [generators[name]() for _ in range(90)]
            }
            rows = [row for row in rows_by_key.values() if rng.random() < 0.9]
            _write(output_dir / f"source_{name}.parquet", columns, rows)
    _write_settings(output_dir)
    return str(output_dir)


def _build_row_generators(rng: random.Random) -> dict:
    choice = rng.choice

    def generate_skewed_id(cardinality: int) -> int:
        return FIRST_ID + (0 if rng.random() < 1 / 3 else rng.randrange(cardinality))

    def generate_timestamp() -> datetime | None:
        random_timestamp = datetime(2023, 12, 1) + timedelta(hours=rng.randrange(9000))
        return choice([None, *[choice(TIMESTAMPS)] * 6, *[random_timestamp] * 5])

    def generate_customer() -> tuple:
        customer_id = generate_skewed_id(CUSTOMER_COUNT)
        parent_id = (
            FIRST_ID + PARENTS[customer_id - FIRST_ID]
            if customer_id - FIRST_ID in PARENTS
            else None
        )
        segment = choice(TEXTS[:3])
        territory = choice(TEXTS[:2])
        return (
            customer_id,
            choice(TEXTS),
            choice(TEXTS),
            segment,
            territory,
            choice(AMOUNTS),
            parent_id,
            choice(TEXTS),
            generate_timestamp(),
        )

    def generate_order() -> tuple:
        customer_id = choice([None, *[generate_skewed_id(CUSTOMER_COUNT + 5)] * 9])
        status = choice(
            [None, "placed", "placed", "paid", "shipped", "Paid", "delivered"]
        )
        return (
            generate_skewed_id(250),
            customer_id,
            choice(DATES),
            choice(AMOUNTS),
            status,
            choice(TEXTS),
            choice(TEXTS),
            generate_timestamp(),
        )

    def generate_order_line() -> tuple:
        row_version = bytes(
            [choice([0, 0x7F, 0x80, 0xFF]), 0, 0, 0, 0, 0, 0, choice([0, 1, 0x80])]
        )
        product_id = choice([None, *[generate_skewed_id(20)] * 5])
        return (
            generate_skewed_id(260),
            choice([1, 1, 2, 3]),
            product_id,
            choice([None, 0, -1, 1, 2]),
            choice(AMOUNTS),
            row_version,
        )

    def generate_product() -> tuple:
        weight = choice([None, 0.1, -0.0, float("inf")])
        discontinued = choice([None, True, False])
        return (
            generate_skewed_id(18),
            choice(TEXTS),
            choice(TEXTS),
            choice(AMOUNTS),
            weight,
            discontinued,
            choice(TEXTS),
            generate_timestamp(),
        )

    def generate_balance() -> tuple:
        change_seq = choice([None, *[FIRST_ID + rng.randrange(150)] * 9])
        return (
            generate_skewed_id(CUSTOMER_COUNT),
            choice(AMOUNTS),
            choice([None, True, False]),
            change_seq,
        )

    return {
        "customers": generate_customer,
        "orders": generate_order,
        "order_lines": generate_order_line,
        "products": generate_product,
        "balances": generate_balance,
    }


def _write_settings(output_dir: Path) -> None:
    def make_control_row(
        source: str,
        destination: str | None,
        driving_column: str,
        primary_keys: list,
        scd_type=1,
        enabled=True,
    ) -> tuple:
        return (
            "Shop",
            "dbo",
            source,
            "spark_catalog",
            "landing",
            destination,
            driving_column,
            primary_keys,
            scd_type,
            enabled,
        )

    def make_spec_entry(
        source: str, destination: str | None, driving_column: str | None
    ) -> dict:
        table_config = driving_column and {"driving_column": driving_column}
        values = [
            "Shop",
            "dbo",
            source,
            "spark_catalog",
            "landing",
            destination,
            table_config,
        ]
        return {"table": dict(zip(table_type.names, values))}

    location_columns = [
        "source_schema",
        "source_table",
        "destination_catalog",
        "destination_schema",
        "destination_table",
    ]
    request_columns = dict.fromkeys(
        ["source_database", *location_columns, "driving_column"], TEXT
    )
    request_columns |= {
        "primary_keys": pa.list_(TEXT),
        "scd_type": pa.int32(),
        "enabled": pa.bool_(),
    }
    control_rows = [
        make_control_row("Customers", "customers", "ModifiedDate", ["CustomerId"], 2),
        make_control_row("Orders", "orders", "ModifiedDate", ["OrderId"]),
        make_control_row("Orders", "orders", "ModifiedDate", ["OrderId"]),
        make_control_row("Orders", "orders", "Archived", [], 5, enabled=False),
        make_control_row(
            "Lines", "order_lines", "RowVersion", ["OrderId", "LineNumber"]
        ),
        make_control_row(
            "Lines", "order_lines", "RowVersion", ["OrderId", "LineNumber"], 2
        ),
        make_control_row(
            "Balances", "balances", "ChangeSeq", ["CustomerId", "CustomerId"], 2
        ),
        make_control_row("orders ", "../É `x`", "At", [None, "Id"]),
        make_control_row('Back\\slash "\U0001f600"\n', "../é `X`", " ", [], 0),
        make_control_row("Products", "PRODUCTS", "ModifiedDate", ["ProductId"]),
    ]
    audit_columns = {"updated_by": TEXT, "updated_at": pa.timestamp("us", "UTC")}
    audited_rows = [
        (*row, None, datetime(2024, 1, day, tzinfo=UTC) if day else None)
        for day, row in enumerate(control_rows)
    ]
    _write(
        output_dir / "ingestion_control.parquet",
        request_columns | audit_columns,
        audited_rows,
    )
    requests = [
        *[make_control_row("New", "new", "At", ["Id"])] * 2,
        make_control_row("Rival", "rival", "At", ["Id"]),
        make_control_row("Rival2", "RIVAL", "At", ["Id"]),
        make_control_row("Broken", "new", "At", [" "]),
        make_control_row("Parked", "orders", "At", ["Id"], enabled=False),
        make_control_row("Products", "products", "At", ["Id"]),
        make_control_row("\t", "tabbed", "At", ["Id"]),
        make_control_row("Nameless", None, "", None, 9),
        make_control_row("", "blank", "At", [], 9),
        make_control_row("Typed", "typed", "At", ["Id"], 3),
    ]
    _write(output_dir / "control_inserts.parquet", request_columns, requests)

    config_fields = {"table_configuration": pa.struct({"driving_column": TEXT})}
    table_type = pa.struct(
        dict.fromkeys(["source_catalog", *location_columns], TEXT) | config_fields
    )
    definition_type = pa.struct(
        {"connection_name": TEXT, "objects": pa.list_(pa.struct({"table": table_type}))}
    )
    entries = [
        None,
        {"table": None},
        make_spec_entry("Customers", "customers", "ModifiedDate"),
        make_spec_entry("Orders", "orders", "ModifiedDate"),
        make_spec_entry("Orders", "orders", None),
        make_spec_entry("Lines", "order_lines", "rowversion"),
        make_spec_entry("Products", "products", "ModifiedDate"),
        make_spec_entry("Gone", "Customers", "ModifiedDate"),
    ]
    specs = [
        (
            "b",
            "ingest-prod",
            None,
            "landing",
            {"connection_name": None, "objects": entries},
        ),
        (
            "c",
            "ingest-prod",
            "spark_catalog",
            None,
            {"connection_name": "other", "objects": entries[:3]},
        ),
        ("a", "ingest-dev", None, None, {"connection_name": "dev", "objects": []}),
        ("d", "transform", None, None, None),
    ]
    spec_columns = dict.fromkeys(
        ["spec_id", "spec_name", "target_catalog", "target_schema"], TEXT
    )
    _write(
        output_dir / "deployed_specs.parquet",
        spec_columns | {"ingestion_definition": definition_type},
        specs,
    )


def _write(path: Path, columns: dict[str, pa.DataType], rows: list[tuple]) -> None:
    records = [dict(zip(columns, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, pa.schema(columns)), path)
