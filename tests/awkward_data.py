"""Small synthetic input tables with many ties, nulls, hot keys and corrupted strings."""

from __future__ import annotations

import csv
import datetime
import io
import random

from tests.support import make_date_row
from tillstar.schema import CSV_HEADER

NAMES = [
    "Kettle",
    "kettle",
    "Kettle ",
    "",
    "Café",
    "Cafe\u0301",
    "😀 mug",
    "\uff5e mug",
    'TV 27", big',
    "two\nlines",
]
CHAINS = [
    "North",
    "north ",
    "Nort",
    "Nor",
    "South",
    "S😀uth",
    "",
    " ",
    "a\\b",
    "x" * 255,
]
BRANDS = ["Acme", "Bolt", "acme", None]
CATEGORIES = ["Kitchen", "Garden", "kitchen ", None]
CHANNELS = ["Online", "Store", "é" * 50, None]
LOCATIONS = ["Leeds", "York, North", None]
DATES = [
    "1000-01-01",
    "1969-12-31",
    "2020-02-29",
    "2020-12-31",
    "2021-01-03",
    "2021-01-04",
    "2021-02-01",
]
DATES += [
    "2021-02-02",
    "2021-12-31",
    "2022-01-03",
    "2022-02-01",
    "2022-06-30",
    "2022-07-01",
    "2022-12-25",
]
PRICES = [
    "10",
    "10",
    "10",
    "5",
    "20",
    "100",
    "1",
    "0",
    "-10",
    "0.0001",
    "99999999999999.9999",
]

BAD_IDS = [None, "", "-1", "1.0", " 1", "1\n", "٣", "x"]
QUANTITY_TEXTS = [
    "02",
    " 2\t",
    "+2",
    "2147483647",
    "0",
    "-2",
    "2.0",
    "2e1",
    "2147483648",
    "\x012",
    "",
    None,
]
PRICE_TEXTS = [
    "$10.00",
    "-10",
    "1,0",
    "10.",
    ".5",
    "19.99995",
    "0.00004",
    "1.2.3",
    ".",
    "free",
    "9" * 15,
    "",
    None,
]
DATE_TEXTS = [
    "15-01-23",
    "2023-01-15",
    "1-12-24",
    "30-12-24",
    "31-12-23",
    "2024-06-30",
    "29-2-24",
]
EDGE_CASE_DATE_TEXTS = [
    "1-1-69",
    "1-1-68",
    "1000-01-01",
    "1582-10-10",
    "9999-12-31",
    "0999-01-01",
    "31-02-23",
    "15-01-23 ",
]
EDGE_CASE_DATE_TEXTS += [
    "15/01/2023",
    "15.01.2023",
    "01-12-2024",
    "31/02/2023",
    "15/01/0999",
    "1/1/2023",
    "",
    None,
]
ARRIVAL_TIMESTAMPS = [
    "2023-01-22T23:59:59",
    "2023-01-23T00:00",
    "2023-12-31T23:59:59",
    "2024-01-01T00:00",
    "2024-07-01T00:00",
]
ARRIVAL_TIMESTAMPS += ["2024-11-30T12:00", "2024-12-01T00:00", "2025-01-06T01:00"]


def _random_sale(rng: random.Random) -> list:
    def sample_value(common_values: list, edge_cases: list):
        return rng.choice(edge_cases if rng.random() < 0.08 else common_values)

    product_id = rng.choice([7] * 10 + list(range(20)))
    return [
        sample_value(
            ["0"] * 40 + [str(sale_id) for sale_id in range(80)] + ["007", "9" * 30],
            BAD_IDS,
        ),
        sample_value([str(product_id)], ["007", *BAD_IDS]),
        sample_value([f"Item {product_id}"], [f"Item {product_id + 1}", None, *NAMES]),
        sample_value([BRANDS[product_id // 5]], ["", *BRANDS]),
        sample_value([CATEGORIES[product_id % 4]], ["", *CATEGORIES]),
        sample_value(["77", "77", "1", "01", "2"], [str(rng.randrange(100)), *BAD_IDS]),
        sample_value(["North"], [None, *CHAINS]),
        sample_value(CHANNELS[:2], ["", *CHANNELS]),
        sample_value(["", None], LOCATIONS),
        sample_value(["1", "2"], QUANTITY_TEXTS),
        sample_value(["10", "20"], PRICE_TEXTS),
        rng.choice(DATE_TEXTS * 8 + EDGE_CASE_DATE_TEXTS),
    ]


def _random_sales(rng: random.Random, count: int) -> list[list]:
    """Generate sales where a third duplicate a single row and others are resent unchanged or with a new date string."""
    sales = [_random_sale(rng) for _ in range(count // 2)]
    sales += [rng.choice(sales) for _ in range(count // 8)]
    sales += [[*sale[:-1], "15/01/2023"] for sale in sales[: count // 10]]
    sales += [
        [
            "5",
            "7",
            "Item 7",
            "Bolt",
            "",
            "77",
            "North",
            "Store",
            "",
            "1",
            "10",
            "15-1-23",
        ]
    ] * (count // 3)
    rng.shuffle(sales)
    return sales


def _random_csv_lines(rng: random.Random) -> list[tuple]:
    columns = list(CSV_HEADER)
    sales = _random_sales(rng, 600)

    def render_csv(header: list[str], num_rows: int, **dialect) -> str:
        buffer = io.StringIO()
        writer = csv.writer(buffer, **{"lineterminator": "\n", **dialect})
        writer.writerow(header)
        for sale in rng.sample(sales, num_rows):
            record = [
                dict(zip(columns, sale)).get(column, "extra") for column in header
            ]
            writer.writerow(
                rng.choice([record] * 30 + [record[:-1], [*record, ""], header, []])
            )
        return buffer.getvalue()

    files = {
        1: render_csv(columns, 500),
        2: render_csv(columns[::-1], 60, lineterminator="\r\n"),
        3: "\n\r\n" + render_csv(["Note", *columns], 300, quoting=csv.QUOTE_ALL),
        4: render_csv([*columns[1:], "saleid"], 20),
        -5: render_csv(columns, 0),
        60: "\n\n",
    }
    return [
        (file_id, 3 * index - 7, line)
        for file_id, contents in files.items()
        for index, line in enumerate(contents.split("\n")[:-1])
    ]


def _random_facts(rng: random.Random) -> list[tuple]:
    def sample_date() -> str | None:
        random_date = datetime.date(2021, 1, 1) + datetime.timedelta(
            days=rng.randrange(700)
        )
        return rng.choice(
            [*DATES, None, random_date.isoformat(), random_date.isoformat()]
        )

    sales = [
        (
            rng.choice([1] * 15 + [*range(-1, 30), 999, None]),
            rng.choice([1] * 10 + [*range(18), 999, None]),
            sample_date(),
            rng.choice([1, 1, 1, 2, 2, 4, 0, -1]),
            rng.choice(PRICES[:-1] * 20 + PRICES[-1:]),
        )
        for _ in range(700)
    ]
    sales += [
        (product_id, 19, *rest)
        for product_id, retailer_id, *rest in sales
        if retailer_id == 2
    ][2:]
    sales += sales[:60]
    return [(3 * index - 5, *sale) for index, sale in enumerate(sales)]


def _corrupt_rows(
    rng: random.Random, rows: list[tuple], oversized_values: dict[int, str]
) -> list[tuple]:
    """Return the rows with nulls, oversized values, duplicate rows and duplicate keys injected."""
    corrupted = [
        tuple(None if rng.random() < 0.03 else value for value in row) for row in rows
    ]
    for index, (column, text) in enumerate(oversized_values.items()):
        corrupted[index] = (
            *corrupted[index][:column],
            text,
            *corrupted[index][column + 1 :],
        )
    return [
        *corrupted,
        *rng.sample(corrupted, 3),
        (rows[-1][0], *rows[-2][1:]),
        (None, *rows[0][1:]),
    ]


def generate_edge_case_rows(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    sales = _random_sales(rng, 1200)
    row_numbers = rng.sample(range(-(10**6), 10**15), len(sales))
    products = [
        (key, rng.choice(NAMES), rng.choice(BRANDS), rng.choice(CATEGORIES))
        for key in range(-1, 32)
    ]
    retailers = [
        (key, rng.choice(CHAINS), rng.choice(CHANNELS), rng.choice(LOCATIONS))
        for key in range(30)
    ]
    dates = [make_date_row(text) for text in DATES[1:]] + [
        (DATES[0], 9, 9, 1999, 4, "Wed", 1)
    ]
    facts = _random_facts(rng)
    return {
        "sales_feed": [
            (row_number, rng.choice(ARRIVAL_TIMESTAMPS), *sale)
            for row_number, sale in zip(row_numbers, sales)
        ],
        "feed_lines": _random_csv_lines(rng),
        "product_dim": [
            *products,
            (40, "Item 7", "Bolt", None),
            (41, "Item 7", "Bolt", None),
        ],
        "retailer_dim": [*retailers, (40, "North", "Store", None)],
        "date_dim": dates,
        "sales_fact": facts,
        "staged_products": _corrupt_rows(
            rng, products, {1: "😀" * 256, 2: "😀" * 255, 3: " " * 256}
        ),
        "staged_retailers": _corrupt_rows(rng, retailers, {2: "c" * 51}),
        "staged_dates": _corrupt_rows(rng, dates, {5: "Wednesdays"}),
        "staged_facts": _corrupt_rows(rng, facts, {}) + facts[5:6] * 300,
    }
