"""Small extracts covering the edge cases that the jobs must handle.

All data here is synthetic, including the malformed messages and files. Unlike in real extracts,
offsets are not ordered by arrival time, batch times are not ordered by batch id, and any value may
be null.
"""

import json
import math
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

TIME = pa.timestamp("us", tz="UTC")
LONG, TEXT = pa.int64(), pa.string()
ORDER_TYPES = {
    **dict.fromkeys(
        ["order_id", "user_id", "product_id", "product_name", "category"], TEXT
    ),
    "price": pa.float64(),
    "quantity": pa.int32(),
    "order_date": pa.date32(),
    "order_status": TEXT,
    "delivery_date": pa.date32(),
}

HOT_ID = "SO-0000731905"
EDGE_CASE_IDS = [
    "",
    " ",
    "12",
    "so-1",
    "SO-1 ",
    "null",
    "é",
    "～",
    "😀",
    "SO-1000000007",
]
EDGE_CASE_PRICES = [0.0, -0.0, -3.0, 1e300, 5e-324, math.nan, math.inf]
CATEGORIES = [
    *(
        "Garden",
        "garden",
        "Garden ",
        "",
        "042",
        "Bath/Spa",
        "Sale=50%",
        "Décor",
        "null",
        "_x",
    ),
    *("__HIVE_DEFAULT_PARTITION__", "[a]{b}*", "long " * 100),
]
MALFORMED_MESSAGES = [
    *(None, "", " \t\r\n", "heartbeat", "null", "12", '"text"', "{}", "[]"),
    '[{"order_id":"SO-1"}]',
    '{"order_id":"SO-1","price":"x","quan',
    '{"order_id":"SO-1"} and more',
    '{"order_id":"SO-1"}{"order_id":"SO-2"}',
    '{"order_id":"SO-1"},{"order_id":"SO-2"}]',
    "{'order_id':'SO-1'}",
    '{"ORDER_ID":"SO-1","shipping":{"order_id":"SO-1"},"":1}',
    '{"order_id":null,"price":true,"quantity":99999999999,"order_date":"2025-02-30"}',
    '{"order_id":12,"price":"2.5","quantity":2.0,"order_date":"2025-03-01 10:00:00"}',
    '{"order_id":"SO-2","price":1,"price":"x","order_status":"a","order_status":null}',
    '{"order_id":"SO-3","user_id":{"a":[1,2]},"order_date":"2025","delivery_date":"03/04/2025"}',
]
MALFORMED_FILES = [
    *(
        "",
        "export failed\n",
        "[]",
        "null",
        '{"order_id":"SO-1"}',
        '[{"order_id":"SO-1"},{"ord',
    ),
    *(
        '[{"order_id":"SO-1"},null]',
        '[{"order_id":"SO-1"},3]',
        '[[{"order_id":"SO-1"}]]',
    ),
    '[{"order_id":"SO-1"}] and more',
    '[{},{"order_id":7,"price":"9.5","quantity":1.5,"order_date":"soon","delivery_date":3}]',
]


class EdgeCaseGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def pick(self, *values):
        """Return a random element of ``values``, or occasionally None."""
        return None if self.random.random() < 0.08 else self.random.choice(values)

    def moment(self, start_day: int, num_days: int) -> datetime:
        """Return a timestamp near a six-hour boundary, so many tie or differ by a microsecond."""
        offset = timedelta(hours=6 * self.random.randrange(4 * num_days))
        jitter = timedelta(microseconds=self.random.choice([0, 0, 1, 20_000_001]))
        return datetime(2025, 3, start_day, tzinfo=UTC) + offset + jitter

    def order_id(self) -> str | None:
        return self.pick(HOT_ID, self.random.choice(EDGE_CASE_IDS), *self._plain_ids(2))

    def order(self) -> dict:
        if self.random.random() < 0.03:
            return dict.fromkeys(ORDER_TYPES)
        return {
            "order_id": self.order_id(),
            "user_id": self.pick("u1", "U1", ""),
            "product_id": self.pick("p1", "p2"),
            "product_name": self.pick("Orvane Reed Lantern", 'a "b"\\\t\r\n é😀\x00'),
            "category": self.pick(*CATEGORIES),
            "price": self.pick(*[2.5, 19.99] * 9, *EDGE_CASE_PRICES),
            "quantity": self.pick(1, 1, 2, 0, -1, 2**31 - 1, -(2**31)),
            "order_date": self.pick(date(2025, 2, 10), date(2025, 3, 1)),
            "order_status": self.pick(
                "Pending", "Completed", "Completed", "pending ", ""
            ),
            "delivery_date": self.pick(
                date(2025, 3, 4), date(2025, 3, 4), date(1500, 1, 1)
            ),
        }

    def orders(self, count: int) -> list[dict]:
        """Generate ``count`` orders, about a quarter of which duplicate the previous one."""
        orders = []
        for _ in range(count):
            orders.append(
                orders[-1] if orders and self.random.random() < 0.25 else self.order()
            )
        return orders

    def order_log(self) -> list[dict]:
        payloads = [*map(self._json, self.orders(300)), *MALFORMED_MESSAGES]
        positions = [
            (p, base + n)
            for p, base in enumerate([0, 2**33, 950, 40])
            for n in range(130)
        ]
        rows, arrived_at = [], None
        for payload, position in zip(
            payloads, self.random.sample(positions, len(payloads)), strict=True
        ):
            arrived_at = (
                arrived_at
                if arrived_at and self.random.random() < 0.5
                else self.moment(3, 10)
            )
            delay = self.pick(0, 2, -5, 3600, 3601, 90_000)
            rows.append(
                {
                    "partition_id": position[0],
                    "msg_offset": position[1],
                    "msg_key": self.order_id(),
                    "msg_value": None if payload is None else payload.encode(),
                    "sent_at": (
                        None if delay is None else arrived_at - timedelta(seconds=delay)
                    ),
                    "arrived_at": arrived_at,
                }
            )
        late_rows = [
            {**row, "partition_id": 9, "arrived_at": self.moment(10, 2)}
            for row in rows[:40]
        ]
        return rows + [{**row, "msg_offset": 3 * n} for n, row in enumerate(late_rows)]

    def stored_orders(self) -> list[dict]:
        rows = [
            {**row, "updated_time": self.pick(self.moment(6, 3))}
            for row in self.orders(90)
        ]
        return rows + rows[:10]

    def staged_orders(self, count: int = 120) -> list[dict]:
        seq_nos = self.random.sample(range(-50, 1000), count)
        return [
            {"seq_no": n, **row}
            for n, row in zip(seq_nos, self.orders(count), strict=True)
        ]

    def order_changes(self) -> list[dict]:
        start_days = {-2: 8, 0: 10, 5: 9, 2**40: 10}
        batch_ids = self.random.choices(list(start_days), [1, 1, 8, 1], k=200)
        return [
            {
                "batch_id": batch_id,
                "batch_time": self.moment(start_days[batch_id], 1),
                **row,
            }
            for batch_id, row in zip(batch_ids, self.staged_orders(200), strict=True)
        ]

    def order_files(self) -> list[dict]:
        file_texts = [
            *(self._json(self.orders(size)) for size in range(1, 14)),
            *MALFORMED_FILES,
        ]
        file_ids = self.random.sample(range(-5, 120), len(file_texts))
        return [
            {"file_id": file_id, "dropped_at": self.moment(8, 1), "file_text": text}
            for file_id, text in zip(file_ids, file_texts, strict=True)
        ]

    def delete_requests(self) -> list[dict]:
        return [
            {"order_id": self.order_id(), "requested_at": self.moment(8, 3)}
            for _ in range(25)
        ]

    def batch_offsets(self) -> list[dict]:
        return [
            {
                "batch_id": batch_id,
                "partition_id": partition_id,
                "end_offset": base_offset + self.random.randrange(-30, 110),
                "planned_at": self.moment(3, 3),
                "committed_at": self.pick(self.moment(3, 4)),
            }
            for batch_id in range(8)
            for partition_id, base_offset in {0: 30, 1: 2**33, 2: 700, 7: 50}.items()
        ]

    def group_offsets(self) -> list[dict]:
        base_offsets = {0: 20, 1: 2**33, 2: 950, 3: 0, 7: 20}
        return [
            {
                "group_id": self.random.choice(
                    ["dispatch", "dispatch", "Dispatch", "", "billing"]
                ),
                "partition_id": partition_id,
                "next_offset": max(
                    0, base_offsets[partition_id] + self.random.randrange(-20, 140)
                ),
                "committed_at": self.moment(5, 1),
            }
            for partition_id in self.random.choices(list(base_offsets), k=80)
        ]

    def table_snapshots(self) -> list[dict]:
        ids = self.random.sample(range(-500, 500), 150)
        parent_ids = [
            self.pick(*[ids[n - 1]] * 12, self.random.choice(ids), 999)
            for n in range(150)
        ]
        parent_ids[:4] = [ids[0], ids[3], ids[1], ids[2]]
        rows = [
            {
                "snapshot_id": snapshot_id,
                "parent_id": parent_id,
                "warehouse_name": self.random.choice(["north", "north", "North", ""]),
                "stored_table": self.random.choice(["orders", "orders_temp", "Orders"]),
                "committed_at": self.moment(1, 3),
                "commit_kind": self.random.choice(["overwrite", "overwrite", "delete"]),
                "added_records": self.pick(0, 4, 9),
                "deleted_records": self.pick(0, 2),
            }
            for snapshot_id, parent_id in zip(ids, parent_ids, strict=True)
        ]
        return rows + rows[::7]

    def _plain_ids(self, count: int) -> list[str]:
        return [f"SO-{self.random.randrange(60)}" for _ in range(count)]

    def _json(self, value) -> str:
        def make_json_safe(order: dict) -> dict:
            price = order["price"]
            is_json_safe = price is None or math.isfinite(price)
            return {**order, "price": price if is_json_safe else json.dumps(price)}

        value = (
            [*map(make_json_safe, value)]
            if isinstance(value, list)
            else make_json_safe(value)
        )
        ensure_ascii = self.random.random() < 0.5
        indent = self.random.choice([None, 1])
        return json.dumps(value, default=str, ensure_ascii=ensure_ascii, indent=indent)


EXTRACT_TYPES = {
    "order_log": {
        **{
            "partition_id": LONG,
            "msg_offset": LONG,
            "msg_key": TEXT,
            "msg_value": pa.binary(),
        },
        **{"sent_at": TIME, "arrived_at": TIME},
    },
    "stored_orders": {**ORDER_TYPES, "updated_time": TIME},
    "staged_orders": {"seq_no": LONG, **ORDER_TYPES},
    "order_changes": {
        "seq_no": LONG,
        "batch_id": LONG,
        "batch_time": TIME,
        **ORDER_TYPES,
    },
    "order_files": {"file_id": LONG, "dropped_at": TIME, "file_text": TEXT},
    "delete_requests": {"order_id": TEXT, "requested_at": TIME},
    "batch_offsets": {
        **dict.fromkeys(["batch_id", "partition_id", "end_offset"], LONG),
        **{"planned_at": TIME, "committed_at": TIME},
    },
    "group_offsets": {
        **{
            "group_id": TEXT,
            "partition_id": LONG,
            "next_offset": LONG,
            "committed_at": TIME,
        },
    },
    "table_snapshots": {
        **{
            "snapshot_id": LONG,
            "parent_id": LONG,
            "warehouse_name": TEXT,
            "stored_table": TEXT,
        },
        **{"committed_at": TIME, "commit_kind": TEXT, "added_records": LONG},
        **dict.fromkeys(
            ["deleted_records", "total_records", "total_files", "total_bytes"], LONG
        ),
    },
}


def write_extracts(output_dir: Path, seed: int, empty: tuple[str, ...] = ()) -> str:
    """Write all extracts to ``output_dir``. Those named in ``empty`` are written with no rows."""
    generator = EdgeCaseGenerator(seed)
    for name, column_types in EXTRACT_TYPES.items():
        rows = [] if name in empty else getattr(generator, name)()
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(column_types)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
