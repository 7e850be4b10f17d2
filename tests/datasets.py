"""Small source tables for tests. All values, including the malformed ones, are synthetic."""

import random
import uuid
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from ordermill.sources.schemas import SCHEMAS

Tables = Mapping[str, Sequence[tuple]]

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "decimal(12,2)": pa.decimal128(12, 2),
    "timestamp_ntz": pa.timestamp("us"),
}

# The last two sort differently by code point than by UTF-16 code unit.
_NAMES = [
    None,
    "",
    "tea",
    "tea",
    "Tea",
    "tea ",
    "oil, herbed",
    "été",
    "～",
    "\U0001f336",
]
_MALFORMED_ID_LISTS = [
    *[
        "NULL",
        " ",
        "7,15",
        "2, ",
        ", ",
        " 3 ,  4",
        "+1, 02",
        "1.0",
        "1e1",
        "3\n",
        "-2, x",
    ],
    "99999999999999999999, 3",
]
_MALFORMED_PICKUP_TIMES = [
    "2021-02-30 10:00:00",
    "2021-03-14 24:00:00",
    "2021-03-14 02:59:60",
    "2021-03-14T02:30:00",
    "2021-03-14 02:30",
    "2021-3-14 2:30:00",
    "2021-03-14 02:30:00.5",
    " 2021-03-14 02:30:00",
    "2021-03-14 02:30:00\n",
    "soon",
]
_DISTANCES = [
    *[
        "4.6km",
        "11.25 km",
        "3",
        "5.7km ",
        "0.285",
        "1.005km",
        "57",
        "0km",
        "-2km",
        "km2km",
        ".5",
    ],
    *["3,5 km", "7.5KM", "2 miles", "km", "NaN", "123456789012"],
]
_DURATIONS = [
    *[
        "10 minutes",
        "20mins",
        "30",
        "5 mins",
        "9mins",
        "105 minutes",
        "0",
        "00 mins",
        "60",
    ],
    *[" 15", "-5", "9.5", "~15", "about 20", "99999999999"],
]
_CANCELLATION_NOTES = [
    "Guest Cancellation",
    "Cancellation",
    "guest cancellation",
    "Cancellation ",
    "late\n",
]
_MISSING_VALUES = [None, "", "null"]

# Times near New York DST transitions, a year boundary, the model cutoffs and the Unix epoch.
_BOUNDARY_TIMESTAMPS = [
    datetime(2021, 3, 14, 1),
    datetime(2020, 11, 1, 0),
    datetime(2020, 12, 31, 22),
    datetime(2021, 4, 30, 22),
    datetime(2021, 6, 2, 22),
    datetime(1969, 12, 31, 22),
]


def to_arrow_table(name: str, rows: Sequence[tuple]) -> pa.Table:
    """Convert ``rows`` to an Arrow table using the schema of the source table ``name``."""
    fields = (column.split() for column in SCHEMAS[name].split(", "))
    schema = pa.schema({field: _ARROW_TYPES[dtype] for field, dtype in fields})
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(output_dir: Path, tables: Tables) -> str:
    """Append a Parquet file to each of ``tables`` and create any other missing table empty."""
    for name in SCHEMAS:
        table_dir = output_dir / f"{name}.parquet"
        if name in tables or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            # Write to a hidden file, then rename, so a running stream never reads a partial file.
            pq.write_table(
                to_arrow_table(name, tables.get(name, [])), table_dir / "_draft"
            )
            (table_dir / "_draft").rename(table_dir / f"{uuid.uuid4()}.parquet")
    return str(output_dir)


def make_edge_case_tables(seed: int = 7) -> Tables:
    """Generate tables with nulls, duplicates, ties, orphan keys, malformed and boundary values."""
    rng = random.Random(seed)
    return {
        **_make_edge_case_loyalty(rng),
        **_make_edge_case_catalogue(rng),
        **_make_edge_case_logs(rng),
    }


def _sometimes_null(rng: random.Random, value):
    return None if rng.random() < 0.08 else value


def _with_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    rows = rows + rng.choices(rows, k=len(rows) // 4)
    rng.shuffle(rows)
    return rows


def _random_id_list(rng: random.Random) -> str | None:
    ids = ", ".join(str(rng.randint(1, 12)) for _ in range(rng.randint(1, 5)))
    return rng.choice(
        [ids, ids, ids, rng.choice(_MALFORMED_ID_LISTS), *_MISSING_VALUES]
    )


def _make_edge_case_loyalty(rng: random.Random) -> Tables:
    def random_date() -> date | None:
        base_date = rng.choice([date(2020, 11, 1), date(2021, 1, 25), date(2021, 5, 1)])
        return _sometimes_null(rng, base_date + timedelta(days=rng.randint(-9, 9)))

    prices = [None, *map(Decimal, ["0.00", "4.50", "4.50", "6.05", "12.00"])]
    names = ["sushi", "sushi", "Sushi", *_NAMES]
    card_ids = ["", "c1 ", "C1", *(f"c{number}" for number in range(30))]
    purchases = [
        (
            _sometimes_null(rng, rng.choice(["counter", *rng.sample(card_ids, 2)])),
            random_date(),
            product_id,
        )
        for product_id in rng.choices([None, 99, *range(len(names) - 1)], k=700)
    ]
    purchases += [
        ("undated", None, 3),
        ("undated", None, 5),
        ("off menu", date(2021, 1, 2), 99),
    ]
    return {
        "menu": [
            (product_id, name, rng.choice(prices))
            for product_id, name in enumerate(names)
        ],
        "members": [
            (card_id, random_date())
            for card_id in ["counter", "undated", "never buys", *card_ids[:24]]
        ],
        "purchases": _with_duplicates(rng, purchases),
    }


def _make_edge_case_catalogue(rng: random.Random) -> Tables:
    pizza_names = ["Meatlovers", "Meatlovers", "Vegetarian", "Vegetarian ", None, ""]
    recipes = [(pizza_id, _random_id_list(rng)) for pizza_id in (2, 4, 5, 6)]
    registration_dates = [
        date(2020, 12, 30),
        date(2020, 12, 31),
        date(2021, 1, 7),
        date(2021, 1, 8),
        None,
    ]
    return {
        "pizza_names": list(enumerate(pizza_names)),
        "pizza_recipes": [(1, "3, 4, 3, 10"), (3, "1"), *recipes],
        "pizza_toppings": list(enumerate(_NAMES, start=1)),
        "runners": [
            (runner_id, rng.choice(registration_dates)) for runner_id in range(1, 14)
        ],
    }


def _make_edge_case_logs(rng: random.Random) -> Tables:
    def make_runner_order(
        order_id: int, order_time: datetime, default_runner_id: int
    ) -> tuple:
        pickup_time = str(
            order_time
            + timedelta(minutes=rng.choice([-70, 0, 10, 10, 30, 70, 120, 130]))
        )
        return (
            order_id,
            _sometimes_null(
                rng, rng.choice([default_runner_id] * 3 + [rng.randrange(12)])
            ),
            rng.choice(
                [pickup_time] * 8
                + [rng.choice(_MALFORMED_PICKUP_TIMES), rng.choice(_MISSING_VALUES)]
            ),
            rng.choice(_DISTANCES + _MISSING_VALUES),
            rng.choice(_DURATIONS + _MISSING_VALUES),
            rng.choice(_CANCELLATION_NOTES + _MISSING_VALUES * 3),
        )

    items = []
    runner_orders = []
    updates = []
    ratings = [(None, 3), (None, 3)]
    for order_id in [-(2**40), 0, 2**62, *range(5_000_000_000, 5_003_000_000, 10_000)]:
        order_time = rng.choice(_BOUNDARY_TIMESTAMPS) + timedelta(
            minutes=10 * rng.randrange(30)
        )
        customer_id = rng.randrange(20)
        for _ in range(rng.choice([0, 1, 1, 2, 3, 6])):
            item_time = order_time + timedelta(
                seconds=rng.choice([0, 0, 0, 0.25, 59, 3600])
            )
            item_customer_id = _sometimes_null(
                rng, rng.choice([customer_id] * 9 + [customer_id + 1])
            )
            pizza_id = _sometimes_null(rng, rng.randrange(8))
            topping_lists = _random_id_list(rng), _random_id_list(rng)
            items.append(
                (
                    order_id,
                    item_customer_id,
                    pizza_id,
                    *topping_lists,
                    _sometimes_null(rng, item_time),
                )
            )
        for _ in range(rng.choice([0, 1, 1, 1, 2, 3])):
            runner_orders.append(
                make_runner_order(order_id, order_time, customer_id // 2)
            )
        for _ in range(rng.choice([0, 0, 1, 2, 6])):
            update_time = order_time + timedelta(hours=rng.randrange(3))
            updates.append(
                (
                    rng.getrandbits(48),
                    *make_runner_order(order_id, order_time, customer_id // 2),
                    update_time,
                )
            )
        for _ in range(rng.choice([0, 1, 1, 2])):
            ratings.append((order_id, rng.choice([None, 0, 1, 2, 3, 4, 5, 5, 55])))
    return {
        "customer_orders": _with_duplicates(rng, items),
        "runner_orders": _with_duplicates(rng, runner_orders),
        "runner_order_updates": _with_duplicates(rng, updates),
        "ratings": _with_duplicates(rng, ratings),
    }
