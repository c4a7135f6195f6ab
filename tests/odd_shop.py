"""Generate a small synthetic shop dataset full of edge cases. The malformed text is intentional.

The data is skewed: one user, one product and one file each account for about a third of the rows. IDs reach the
64-bit limits, and there are nulls, NaNs, duplicates, ties and values exactly on a threshold.
"""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

NAN, INF = float("nan"), float("inf")
HOT_USER, HOT_PRODUCT = 7, 417
USERS = [
    HOT_USER,
    0,
    -3,
    2**63 - 1,
    -(2**63),
    2**32 + 7,
    *range(100, 100 + 54 * 37, 37),
]
PRODUCTS = [HOT_PRODUCT, 0, -5, 2**63 - 1, 2**32 + 417, *range(1000, 1065)]

_NEW_YEAR_TIMESTAMP = int(datetime(2022, 1, 1, tzinfo=UTC).timestamp())
_EDGE_CASE_TIMESTAMPS = [
    0,
    -1,
    _NEW_YEAR_TIMESTAMP * 1000,
    253_402_300_799,
    253_402_300_800,
    2**63 - 1,
    -(2**63),
]
_EDGE_CASE_INTEGERS = [
    "+7",
    "007",
    " 7",
    "7\t",
    "\x017",
    "7.0",
    "",
    "x",
    "٧",
    "7 ",
    "7\x7f",
    "9223372036854775808",
    "-",
]
_EDGE_CASE_DECIMALS = [
    "4.",
    ".5",
    "4e0",
    "+3",
    "-0",
    " 4 ",
    "NaN",
    "Infinity",
    "1e999",
    "4d",
    "0x1p2",
    ".",
    "1e",
    '"4"',
]
_TAGS = ["sale", "Sale", "café", "café", "书", *(f"tag{i}" for i in range(9))]

_ID = pa.int64()
_TEXT = pa.string()
_NUMBER = pa.float64()
_LINE_FIELDS = {"line_id": _ID, "file_name": _TEXT, "line_text": _TEXT}
_DETAIL_FIELDS = dict.fromkeys(
    ["product_name", "image_url", "categories", "tags"], _TEXT
)
_SCHEMAS = {
    "product_lines": _LINE_FIELDS,
    "rating_lines": _LINE_FIELDS,
    "legacy_rating_lines": _LINE_FIELDS,
    "products": {"listing_id": _ID, "product_id": _ID, **_DETAIL_FIELDS},
    "ratings": {
        "rating_id": _ID,
        "user_id": _ID,
        "product_id": _ID,
        "rating": _NUMBER,
        "rated_at": _ID,
    },
    "rating_messages": {
        "message_id": _ID,
        "received_at": pa.timestamp("us", "UTC"),
        "payload": _TEXT,
    },
    "recent_lists": {"list_key": _TEXT, "entries": pa.list_(_TEXT)},
    "product_neighbors": {
        "product_id": _ID,
        "recs": pa.list_(pa.struct({"product_id": _ID, "score": _NUMBER})),
    },
    "product_factors": {"product_id": _ID, "features": pa.list_(pa.float32())},
    "user_factors": {"user_id": _ID, "features": pa.list_(pa.float32())},
}


def write_edge_case_dataset(data_dir: Path, seed: int = 1) -> str:
    """Generate all input tables and write them to ``data_dir``."""
    generator = _ShopDataGenerator(seed)
    for name in _SCHEMAS:
        write_table(data_dir, name, getattr(generator, name)())
    return str(data_dir)


def write_empty_dataset(data_dir: Path) -> str:
    """Write all input tables with their schemas but no rows."""
    for name in _SCHEMAS:
        write_table(data_dir, name, [])
    return str(data_dir)


def write_table(data_dir: Path, name: str, rows: list[tuple]) -> None:
    """Write one input table as a Parquet file."""
    schema = pa.schema(_SCHEMAS[name])
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    pq.write_table(table, data_dir / f"{name}.parquet")


class _ShopDataGenerator(random.Random):
    def product_lines(self) -> list[tuple]:
        def make_line() -> str:
            product_id = self._mostly(str(self._product()), _EDGE_CASE_INTEGERS, 0.2)
            name = self.choice(["Lamp", ' "Desk" ', "", "　书", "a^b", "back\\"])
            return "^".join(
                [
                    product_id,
                    name,
                    "1,2",
                    "B0",
                    "img.example/1",
                    "home",
                    self.choice(["sale", "", " "]),
                ]
            )

        return self._lines(
            [
                self._mostly(make_line(), ["", " \t", "1^short", "^^^^^^"])
                for _ in range(120)
            ],
            "5^a^^^u^c^t",
        )

    def rating_lines(self) -> list[tuple]:
        return self._lines(
            [self._rating_text(",") for _ in range(500)],
            f"100,1000,4,{_NEW_YEAR_TIMESTAMP},,",
        )

    def legacy_rating_lines(self) -> list[tuple]:
        return self._lines(
            [self._rating_text("::") for _ in range(150)] + ["1:::2::3::4"],
            "1::2::3::4",
        )

    def products(self) -> list[tuple]:
        def make_listing(product_id: int | None) -> tuple:
            name = self.choice(["Lamp", "lamp", "", None])
            categories = self.choice(["home", "home| toys |", "|", None])
            return (
                product_id,
                name,
                self._mostly("img.example/1", [None]),
                categories,
                self._tags(),
            )

        return self._numbered(
            [
                make_listing(product_id)
                for product_id in [*PRODUCTS[:-6], *[HOT_PRODUCT] * 30, None, 9, 1001]
            ]
        )

    def ratings(self) -> list[tuple]:
        def make_rating() -> tuple:
            key = self._mostly(self._user(), [None], 0.02), self._mostly(
                self._product(), [None], 0.02
            )
            rating = self._mostly(
                self._stars(), [None, NAN, INF, -INF, -1.0, 0.0, 10.0]
            )
            return *key, rating, self._mostly(self._time(), [None], 0.05)

        duplicates = [(HOT_USER, HOT_PRODUCT, 5.0, _NEW_YEAR_TIMESTAMP)] * 60 + [
            (None, None, NAN, None)
        ] * 2
        return self._numbered(
            [make_rating() for _ in range(1200)]
            + duplicates
            + [(55, 1000, None, 0), (56, 1000, 4.0, 0)]
        )

    def rating_messages(self) -> list[tuple]:
        payloads = [
            self._mostly(self._rating_text("|"), [None, "1|2|3|4", "7|417|5|0"])
            for _ in range(400)
        ]
        start = datetime(2024, 12, 22, tzinfo=UTC)
        hour_offsets = [i * 0.7 + self.randint(-30, 30) for i in range(len(payloads))]
        return [
            (3 * i - 9, start + timedelta(hours=hour_offsets[i]), payload)
            for i, payload in enumerate(payloads)
        ]

    def recent_lists(self) -> list[tuple]:
        def make_entry() -> str:
            return self._mostly(
                f"{self._product()}:{self._stars()}",
                [" 417 : 3 :x", "417", "", "x:4", "417:NaN"],
                0.2,
            )

        keys = [f"userId:{user}" for user in USERS[:-8]] + [
            "uid:5",
            "userid:7",
            "userId:07",
            "userId:7:bak",
            "userId:",
        ]
        return [
            (key, [make_entry() for _ in range(self.choice([1, 2, 6, 21, 30]))])
            for key in [*keys, "userId:-0"]
        ]

    def product_neighbors(self) -> list[tuple]:
        def make_neighbor() -> tuple | None:
            score = self._mostly(
                round(self.uniform(0.3, 1), 2), [0.4, 0.6, None, NAN, INF, -0.5], 0.2
            )
            return self._mostly(
                (self.choice(PRODUCTS[:40]), score), [None, (None, 0.9)], 0.05
            )

        neighbor_lists = [
            (
                product_id,
                [make_neighbor() for _ in range(self.choice([0, 1, 3, 15, 60]))],
            )
            for product_id in PRODUCTS[1:40]
        ]
        chain = [
            (product_id, [(product_id + 1, 0.7)]) for product_id in range(5000, 5060)
        ]
        return [
            (HOT_PRODUCT, [make_neighbor() for _ in range(90)]),
            *neighbor_lists,
            *chain,
            (6000, [(6001, 0.6)]),
        ]

    def product_factors(self) -> list[tuple]:
        return self._vectors(PRODUCTS[:-3])

    def user_factors(self) -> list[tuple]:
        return self._vectors([*USERS[:-6], 99])

    def _mostly(self, default: object, alternatives: list, probability: float = 0.1):
        return self.choice(alternatives) if self.random() < probability else default

    def _user(self) -> int:
        return self._mostly(self.choice(USERS), [HOT_USER], 1 / 3)

    def _product(self) -> int:
        return self._mostly(self.choice(PRODUCTS), [HOT_PRODUCT], 1 / 3)

    def _stars(self) -> float:
        return self.randint(2, 10) / 2

    def _time(self) -> int:
        return self._mostly(
            _NEW_YEAR_TIMESTAMP
            + 86_400 * self.choice([-40, -7, -6, -1, 0, 35, 100, 1000]),
            _EDGE_CASE_TIMESTAMPS,
        )

    def _tags(self) -> str | None:
        tags = self._mostly(
            self.sample(_TAGS, self.choice([1, 3, 5, 5, 13])), [_TAGS[:5]], 1 / 3
        )
        return self._mostly("|".join(tags), [None, "", " sale ||sale"])

    def _rating_text(self, separator: str) -> str:
        values = self._user(), self._product(), self._stars(), self._time()
        edge_cases_by_field = (
            _EDGE_CASE_INTEGERS,
            _EDGE_CASE_INTEGERS,
            _EDGE_CASE_DECIMALS,
            _EDGE_CASE_INTEGERS,
        )
        fields = [
            self._mostly(str(value), edge_cases, 0.07)
            for value, edge_cases in zip(values, edge_cases_by_field)
        ]
        return separator.join(
            self._mostly(
                fields, [[], ["  "], fields[:3], [*fields, "extra"], [*fields, ""]]
            )
        )

    def _vectors(self, entity_ids: list[int]) -> list[tuple]:
        duplicate_vector = [0.5, -0.25] * 5
        edge_case_vectors = [
            [0] * 10,
            [NAN] + [1] * 9,
            [INF] * 10,
            [None] + [1] * 9,
            [1] * 9,
            [1] * 11,
            [],
            [-9] * 10,
        ]
        valid_vectors = [
            self._mostly(
                [self.gauss(0.3, 0.5) for _ in range(10)], [duplicate_vector], 1 / 3
            )
            for _ in entity_ids
        ]
        return list(
            zip(
                entity_ids, valid_vectors[: -len(edge_case_vectors)] + edge_case_vectors
            )
        )

    def _lines(self, texts: list[str], valid_line: str) -> list[tuple]:
        file_names = ["big.txt", "007", "a b%20=c.txt"]
        return self._numbered(
            [(self.choice(file_names), text) for text in texts]
            + [("ok.txt", valid_line), ("ok.txt", "")]
        )

    def _numbered(self, rows: list[tuple]) -> list[tuple]:
        return [
            (row_id, *row)
            for row_id, row in zip(
                self.sample(range(-50, 10 * len(rows)), len(rows)), rows
            )
        ]
