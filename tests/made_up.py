"""Row and table builders for tests. All orders, names and corrupted payloads are synthetic."""

from __future__ import annotations

import json
import random
import re
from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ordermart import schemas
from ordermart.functions.json_values import TYPE_NAMES
from ordermart.sources.inputs import INPUT_SCHEMAS, input_path

MISSING = object()
TOPIC_START = datetime(2026, 3, 30, tzinfo=UTC)


def event(**overrides) -> dict:
    """Build an order event from valid defaults and overrides, omitting fields set to `MISSING`."""
    defaults = {
        "order_id": "o1",
        "buyer_id": "b1",
        "seller_id": "s1",
        "seller_name": "Alder Goods",
        "seller_city": "Northam",
        "product_id": "p1",
        "product_name": "Pocket Atlas",
        "category": "Books",
        "quantity": 2,
        "unit_price": 5.0,
        "total_amount": 10.0,
        "status": "CREATED",
        "buyer_city": "Southam",
        "event_ts": "2026-03-04T09:00:00",
    }
    return {
        name: value
        for name, value in (defaults | overrides).items()
        if value is not MISSING
    }


def payload(**overrides) -> str:
    return json.dumps(event(**overrides))


def delivery(**overrides) -> dict:
    """Build a Bronze row: an order event with an ingestion timestamp."""
    return event(**({"ingested_at": "2026-03-04T12:00:00.000000+00:00"} | overrides))


def messages(payloads: Iterable[str | None], first_id: int = 0) -> list[dict]:
    """Wrap payloads in messages with the same key and shard, timestamped one minute apart."""
    return [
        {
            "message_id": n,
            "shard": 0,
            "broker_ts": TOPIC_START + timedelta(minutes=n),
            "msg_key": "s1",
            "payload": text,
        }
        for n, text in enumerate(payloads, start=first_id)
    ]


def create_df(
    spark: SparkSession, schema: StructType, rows: Iterable[dict]
) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema))
    )


def create_df_from_tuples(
    spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]
) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    return create_df(spark, schema, (dict(zip(schema.names, row)) for row in rows))


def write_parquet(path: Path | str, schema: StructType, rows: Iterable[dict]) -> None:
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), path)


def write_raw_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all raw tables to `folder` and return its path. Tables not provided are written empty."""
    for name, schema in INPUT_SCHEMAS.items():
        write_parquet(input_path(str(folder), name), schema, tables.get(name, []))
    return str(folder)


def generate_dirty_tables(seed: int) -> dict[str, list[dict]]:
    """Generate small tables with ties, nulls, edge cases and one hot key per entity (about a third of the rows)."""
    generator = _DirtyDataGenerator(seed)
    bronze = generator.with_repeats([generator.delivery() for _ in range(700)])
    bronze += [
        row | {"ingested_at": generator.arrival(generator.moment())}
        for row in generator.sample(bronze, 60)
    ]
    redelivered = [
        json.dumps({name: row[name] for name in schemas.EVENT.names})
        for row in generator.sample(bronze, 40)
    ]
    payloads = generator.with_repeats(
        [generator.payload() for _ in range(400)] + redelivered
    )
    return {
        "bronze_orders": bronze,
        "bronze_archive": [
            generator.delivery() | {"quantity": 2**33, "category": "Retired"}
            for _ in range(10)
        ],
        "order_messages": [
            generator.message(index, text) for index, text in enumerate(payloads)
        ],
        "seller_loads": generator.with_repeats(
            [generator.seller_load(load_id) for load_id in range(150)]
        ),
        "product_loads": generator.with_repeats(
            [generator.product_load(load_id) for load_id in range(120)]
        ),
        "seller_daily_loads": [generator.increment(load_id) for load_id in range(300)],
        "contract_drafts": [generator.draft_rule(rule_id) for rule_id in range(60)],
    }


def generate_corrupted_payloads(seed: int, count: int) -> list[str]:
    """Generate dirty payloads with a random JSON fragment spliced in, mostly at token boundaries."""
    generator = _DirtyDataGenerator(seed)
    fragments = [
        *'{}[]",:\\ \n\t\v\x00-.e01/',
        "",
        "E+2",
        "null",
        "true",
        '"a":1,',
        "[]",
        "\N{NO-BREAK SPACE}",
    ]
    corrupted = []
    for _ in range(count):
        text = generator.payload() or ""
        boundaries = [match.end() for match in re.finditer(r"[:,}]|\d(?=,)", text)]
        offset = generator.choice(
            [0, len(text), generator.randint(0, len(text)), *boundaries]
        )
        corrupted.append(
            text[:offset]
            + generator.choice(fragments)
            + text[offset + generator.choice([0, 0, 1]) :]
        )
    return corrupted


class _DirtyDataGenerator(random.Random):
    def mostly(self, default, *edge_cases):
        return self.choice(edge_cases) if self.random() < 0.12 else default

    def key(self, prefix: str, count: int) -> str | None:
        index = 0 if self.random() < 1 / 3 else self.randrange(count)
        return self.mostly(
            f"{prefix}{index}",
            None,
            "",
            f"{prefix.upper()}1",
            f"{prefix}1 ",
            "Ａ",
            "\U0001f381",
        )

    def with_repeats(self, rows: list) -> list:
        rows_with_duplicates = rows + self.choices(rows, k=len(rows) // 8)
        self.shuffle(rows_with_duplicates)
        return rows_with_duplicates

    def moment(self) -> datetime:
        day = datetime(2026, 2, 28) + timedelta(
            days=self.choice([0, 1, 2, 8, 9, 26, 27])
        )
        minutes = self.choice([0, 0, 30, 45, 60, 91, 720, 1410, 1439])
        return day + timedelta(minutes=minutes, microseconds=self.mostly(0, 1, 999999))

    def time_text(self, timestamp: datetime) -> str | None:
        format_variants = [
            timestamp.isoformat(),
            timestamp.isoformat(" "),
            f"{timestamp.isoformat(timespec='microseconds')}Z",
            f"{(timestamp + timedelta(minutes=330)).isoformat()}+05:30",
            f"{(timestamp - timedelta(hours=4)).isoformat()}-04:00",
        ]
        edge_cases = [
            None,
            "",
            "soon",
            "2026",
            "10:30",
            "2026-02-30T10:00:00",
            str(timestamp.date()),
            "1969-12-31T23:59:59.5",
        ]
        return self.mostly(
            self.choice(format_variants),
            *edge_cases,
            f"{timestamp.isoformat(timespec='minutes')}+01:00",
        )

    def arrival(self, event_time: datetime) -> str:
        lag = timedelta(seconds=self.choice([1, 2, 2, 90, -5, 86400, 86401, 700000]))
        return self.mostly(
            f"{(event_time + lag).isoformat()}+00:00",
            f"{event_time.isoformat()}+00:00",
            "unknown",
        )

    def city(self) -> str | None:
        edge_cases = [None, "", "northam", "E\N{COMBINING ACUTE ACCENT}vry"]
        return self.mostly(self.choice(["Northam", "Southam", "Évry"]), *edge_cases)

    def status(self) -> str | None:
        return self.mostly(
            self.choice([*schemas.STATUSES, "CREATED"]),
            None,
            "",
            "cancelled",
            "CREATED ",
            "LOST",
        )

    def category(self) -> str | None:
        edge_cases = [
            None,
            "",
            "books",
            " Books ",
            "Garden/Pets",
            "Total",
            "Bücher",
            "__HIVE_DEFAULT_PARTITION__",
            "x" * 300,
        ]
        return self.mostly(
            self.choice(["Books", "Sports", "Home & Kitchen"]), *edge_cases
        )

    def event(self, event_time: datetime) -> dict:
        quantity = self.choice([1, 1, 2, 3])
        price = self.choice([1.005, 2.5, 2.5, 7.5, 7.51, 0.83, 19.99, 0.004999])
        return {
            "order_id": self.key("o", 260),
            "buyer_id": self.key("b", 12),
            "seller_id": self.key("s", 25),
            "seller_name": self.mostly(
                self.choice(["Alder", "Birch"]), None, "", "Unknown"
            ),
            "seller_city": self.city(),
            "product_id": self.key("p", 9),
            "product_name": self.mostly(
                self.choice(["Atlas", "Racket", "Pan"]),
                None,
                "",
                'A "b"\\\n\tc \U0001f381',
            ),
            "category": self.category(),
            "quantity": self.mostly(quantity, None, 0, -1),
            "unit_price": self.mostly(price, None, 0.0, -2.505),
            "total_amount": self.mostly(
                round(quantity * price, 6), None, 0.0, -3.335, 2.51, 2.510001, 1e-9
            ),
            "status": self.status(),
            "buyer_city": self.city(),
            "event_ts": self.time_text(event_time),
        }

    def delivery(self) -> dict:
        event_time = self.moment()
        return self.event(event_time) | {"ingested_at": self.arrival(event_time)}

    def payload(self) -> str | None:
        fields = self.event(self.moment())
        if self.random() < 0.4:
            name = self.choice(
                [
                    *fields,
                    "quantity",
                    "quantity",
                    "total_amount",
                    "coupon",
                    "Status",
                    "a.b",
                ]
            )
            fields[name] = self.choice(
                [
                    MISSING,
                    MISSING,
                    None,
                    2.0,
                    2.5,
                    "2",
                    "007",
                    "1.50",
                    True,
                    2**31,
                    [1],
                    {"a": 1},
                ]
            )
        text = json.dumps(
            event(**fields),
            indent=self.mostly(None, 1),
            ensure_ascii=self.random() < 0.5,
        )
        malformed = [
            None,
            "",
            text[:40],
            text.replace('"', "'"),
            f"{text} x",
            f'{text[:-1]}, "status": 1, "status": 2}}',
        ]
        return self.mostly(text, *malformed, f"[{text}]", "17", "null", "{}")

    def message(self, index: int, text: str | None) -> dict:
        key = self.key("s", 25)
        broker_ts = TOPIC_START + timedelta(
            minutes=5 * index, days=index // 50, microseconds=self.mostly(0, 250000)
        )
        shard = 3 if key is None else sum(key.encode()) % 3
        return {
            "message_id": 3 * index,
            "shard": shard,
            "broker_ts": broker_ts,
            "msg_key": key,
            "payload": text,
        }

    def load(self, load_id: int) -> dict:
        return {
            "load_id": load_id,
            "loaded_at": self.moment().replace(microsecond=0, tzinfo=UTC),
        }

    def seller_load(self, load_id: int) -> dict:
        return self.load(load_id) | {
            "seller_id": self.key("s", 30),
            "seller_name": self.mostly(
                self.choice(["Alder", "Alder", f"Firm {load_id % 40}"]),
                None,
                "",
                " ALDER  ",
            ),
            "city": self.mostly("Northam", None, "", "northam ", "Southam"),
            "category": self.mostly("Books", None, "Sports"),
            "registered_at": self.mostly(self.moment().replace(tzinfo=UTC), None),
        }

    def product_load(self, load_id: int) -> dict:
        return self.load(load_id) | {
            "product_id": self.key("p", 8),
            "product_name": self.mostly("Atlas", None),
            "category": self.category(),
            "seller_id": self.key("s", 25),
            "base_price": self.mostly(self.choice([2.5, 7.5]), None, 0.0),
        }

    def increment(self, load_id: int) -> dict:
        sign = self.choice([1, -1])
        return self.load(load_id) | {
            "sales_date": self.mostly(date(2026, 3, self.randint(1, 3)), None),
            "seller_id": self.key("s", 12),
            "category": self.mostly("Books", None, ""),
            "total_orders": self.mostly(sign, None, 0),
            "total_gmv": self.mostly(
                sign * self.choice([0.1, 0.1, 0.2, 0.3]), None, 0.0, 0.000001
            ),
            "cancelled_orders": self.mostly(0, None, sign),
        }

    def draft_rule(self, rule_id: int) -> dict:
        return {
            "rule_id": rule_id,
            "draft_name": f"draft {rule_id % 17}",
            "field_name": self.choice(
                [
                    "quantity",
                    "category",
                    "buyer_city",
                    "coupon",
                    "a.b",
                    "it's",
                    "total_amount",
                ]
            ),
            "rule_kind": self.choice(
                ["required", "type", "type", "minLength", "minimum", "enum", "pattern"]
            ),
            "wanted_type": self.choice([None, *TYPE_NAMES, "date"]),
            "lower_limit": self.choice([None, 0.0, 2.0, 4.5]),
            "allowed_values": self.choice(
                [None, [], ["Books", None], ["2", "Northam"]]
            ),
        }
