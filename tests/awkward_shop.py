"""Test data for a small shop with a high rate of edge cases and data quality issues.

All data is synthetic, including the email addresses and the deliberately corrupted text.
"""

import math
import random
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

EDGE_CASE_NUMBERS = [
    *(
        None,
        "",
        " ",
        ".",
        "-",
        "e5",
        "1e",
        "NaN",
        "Infinity",
        "n/a",
        "$4",
        "4,5",
        "1_0",
        "0x1F",
        "1d",
        "1 2",
    ),
    *(
        "\t3",
        "3\n",
        "٣",
        "３",
        "-0",
        "-1",
        "0",
        "0.9",
        ".5",
        "5.",
        "+.5e1",
        "0e99",
        "1e30",
        "1e-99999999",
    ),
    *(
        "1e999999999999",
        "2.99999999999999999999999999",
        "0.00004",
        "0.00005",
        "2147483647.9",
        "2147483648",
    ),
    *(
        "9007199254740993",
        "9223372036854775807",
        "9223372036854775808",
        "-9223372036854775808",
    ),
    "99999999999999.99995",
]
EDGE_CASE_DATES = [
    None,
    "",
    "2026-6-1",
    "2026-02-30",
    " 2026-06-01",
    "2026-06-01\n",
    "2026-06-01 10:00:00",
    "0000-01-01",
]
CHANNELS = [
    *(
        "web",
        "web",
        "mobile",
        "store",
        "Web",
        " web",
        "STORE ",
        "\tweb",
        None,
        "",
        " ",
        "店頭",
        "😀",
        "￮",
    ),
    *(
        'a,"b"',
        '"',
        '""',
        "back\\slash\\",
        "two\nlines",
        "two\r\nlines",
        "return\r",
        "\n",
        "#1",
        "null",
        "x" * 5000,
    ),
]
TIERS = ["standard", "silver", "gold", "platinum", "Gold", "gold ", "", None]
COUNTRIES = ["US", "NA", "DE", "us", "US\n", "ÅL", "", None]
CATEGORIES = ["books", "home", "sports", "Books", "home ", "", None]
PATHS = [
    *(
        f"inbox/dt=2026-06-0{day}/orders-{part}.csv"
        for day in (1, 2, 4, 5)
        for part in range(2)
    ),
    "inbox/dt=2026-06-01/résumé 100%/[a]*.csv",
    "inbox/dt=2026-06-02/again/dt=2026-06-01/orders.csv",
    "inbox/dt=June/xdt=2026-06-045/" + "deep/" * 80 + "_orders.csv",
    "inbox/dt=2026-06-31/dt=2026-06-01/orders.csv",
    "inbox/orders.csv",
    "",
]
HUGE_ID = 2**62


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    fact_rows = _generate_fact(rng)
    return {
        "order_feed": _generate_feed(rng),
        "shop_customers": _generate_customers(rng),
        "shop_products": _generate_products(rng),
        "fact_order_items": fact_rows,
        "staged_order_items": _staged(rng, fact_rows),
        "daily_category_sales": _generate_summary(rng),
        "etl_run_log": _generate_run_log(rng),
        "etl_run_events": _generate_run_events(rng),
    }


def _round_to_cents(amount: Decimal) -> Decimal:
    return amount.quantize(Decimal("0.01"), ROUND_HALF_UP)


def _generate_feed(rng: random.Random) -> list[dict]:
    def generate_numeric_string(value, edge_case_rate: float = 0.06) -> str | None:
        representations = [f"{value}"] * 5 + [
            f" {value} ",
            f"+{value}",
            f"00{value}",
            f"{value * 10}E-1",
            f"{value:.5f}",
        ]
        return rng.choice(
            EDGE_CASE_NUMBERS if rng.random() < edge_case_rate else representations
        )

    def generate_feed_row(path: str) -> dict:
        order_date = date(2026, 6, 1) + timedelta(
            days=rng.choice([-40, -1, 0, 0, 1, 1, 3, 4])
        )
        return {
            "order_item_id": generate_numeric_string(rng.randrange(1, 2400, 9)),
            "order_id": generate_numeric_string(
                rng.randrange(1, 4) if rng.random() < 0.1 else rng.randrange(4, 5000)
            ),
            "order_date": (
                rng.choice(EDGE_CASE_DATES) if rng.random() < 0.06 else str(order_date)
            ),
            "customer_id": generate_numeric_string(rng.choice([1, rng.randrange(70)])),
            "product_id": generate_numeric_string(rng.randrange(40)),
            "quantity": generate_numeric_string(rng.randrange(1, 4)),
            "unit_price": generate_numeric_string(
                Decimal(rng.choice(["0.004", "1.005", "19.99", "20", "33.33335"])),
                edge_case_rate=0,
            ),
            "channel": rng.choice(CHANNELS),
            "source_path": path,
        }

    rows = [generate_feed_row(rng.choice(PATHS)) for _ in range(900)]
    rows += [
        generate_feed_row(PATHS[0]) | {"quantity": "1", "unit_price": price}
        for price in EDGE_CASE_NUMBERS
    ]
    rows += [original | {"channel": rng.choice(CHANNELS)} for original in rows[:150]]
    rows += [
        original | {"source_path": rng.choice(PATHS)} for original in rows[100:250]
    ]
    rows += [
        generate_feed_row("inbox/dt=2026-06-03/nothing-valid.csv") | {"quantity": "0"}
        for _ in range(5)
    ]
    rows += [
        generate_feed_row("inbox/dt=2026-06-09/nothing-on-time.csv") for _ in range(20)
    ]
    rows += [
        generate_feed_row("inbox/dt=2026-06-07/sound.csv")
        | {"order_date": "2026-06-07", "unit_price": "50"}
        for _ in range(9)
    ]
    rows += [dict.fromkeys(rows[0]) | {"source_path": PATHS[0]}] * 2
    return rows + rows[:40] + [rows[1]] * 500


def _generate_customers(rng: random.Random) -> list[dict]:
    emails = [
        None,
        "",
        " ",
        "a@example.com",
        " A@example.com",
        "é@example.com",
        "É@example.com",
        "b@example.org\t",
    ]
    return [
        {
            "customer_id": customer_id,
            "email": (
                rng.choice(emails)
                if rng.random() < 0.4
                else f"c{customer_id // 2}@example.net"
            ),
            "first_name": rng.choice(["Zoë", "", None]),
            "last_name": rng.choice(["O'Neil", "y" * 3000, None]),
            "country": rng.choice(COUNTRIES),
            "signup_date": rng.choice([None, date(2024, 2, 29), date(2026, 4, 1)]),
            "customer_tier": rng.choice(TIERS),
            "is_active": rng.choice([True, True, False, None]),
        }
        for customer_id in (-HUGE_ID, HUGE_ID, *(i for i in range(200) if i % 7 != 3))
    ]


def _generate_products(rng: random.Random) -> list[dict]:
    amounts = [
        None,
        *map(Decimal, ["0", "-1", "9.9999", "12.345", "20", "20", "25", "22.2222"]),
    ]
    return [
        {
            "product_id": product_id,
            "sku": rng.choice(
                [None, " ", "sku-1", "SKU-1 ", f"SKU-{product_id}", f"SKU-{product_id}"]
            ),
            "product_name": rng.choice([None, 'The "Big" one', "Größe"]),
            "category": rng.choice(CATEGORIES),
            "unit_cost": rng.choice(amounts),
            "list_price": rng.choice(amounts),
            "is_discontinued": rng.choice([True, False, False, None]),
        }
        for product_id in (HUGE_ID, *(i for i in range(300) if i % 9 != 4))
    ]


def _generate_fact(rng: random.Random) -> list[dict]:
    def generate_order_item(order_id: int, customer_id: int, product_id: int) -> dict:
        quantity = rng.choice([1, 1, 2, 3, 7, 0, -1])
        price = Decimal(
            rng.choice(
                [
                    "0.004",
                    "-5",
                    "10",
                    "16",
                    "18",
                    "20",
                    "20",
                    "20",
                    "20.0001",
                    "30",
                    "40",
                    "41",
                ]
            )
        )
        cost = rng.choice([None, Decimal("12.345"), Decimal("20")])
        revenue = _round_to_cents(quantity * price) + rng.choice(
            [0] * 15 + [Decimal("0.01")]
        )
        margin = None if cost is None else _round_to_cents(quantity * (price - cost))
        return {
            "order_id": order_id,
            "order_date": date(2025, 12, 20)
            + timedelta(days=rng.choice([*range(40), *range(75, 163)])),
            "customer_id": customer_id,
            "customer_tier": rng.choice(["gold"] * 8 + TIERS),
            "customer_country": rng.choice(COUNTRIES),
            "product_id": product_id,
            "product_category": rng.choice(CATEGORIES),
            "quantity": quantity,
            "unit_price": price,
            "unit_cost": cost,
            "gross_revenue": revenue,
            "gross_margin": rng.choice([margin] * 15 + [None, Decimal(1)]),
            "margin_pct": (
                _round_to_cents(100 * margin / revenue)
                if revenue and margin is not None
                else None
            ),
            "channel": rng.choice(CHANNELS),
            "etl_run_id": f"run {rng.randrange(0, 90, 3)}",
            "loaded_at": datetime(2026, 3, 8, 2, 30, 0, rng.randrange(10**6)),
        }

    def generate_small_order_item() -> dict:
        order_id = rng.randrange(10, 400)
        customer_id = rng.choice([order_id // 2] * 12 + [order_id // 2 + 1, 1])
        return generate_order_item(
            order_id, customer_id, rng.choice([1, rng.randrange(12), rng.randrange(40)])
        )

    order_items = [generate_small_order_item() for _ in range(900)]
    # Add orders that exceed the size limit for enumerating product pairs and have partially overlapping products.
    order_items += [
        generate_order_item(
            order_id, 1, rng.randrange(15 * order_id, 15 * order_id + 70)
        )
        for order_id in range(4)
        for _ in range(270)
    ]
    order_items += [
        generate_order_item(HUGE_ID, HUGE_ID, HUGE_ID),
        generate_order_item(-1, -HUGE_ID, 999) | {"product_category": "single"},
    ]
    rng.shuffle(order_items)
    return [row | {"order_item_id": index} for index, row in enumerate(order_items)]


def _staged(rng: random.Random, fact_rows: list[dict]) -> list[dict]:
    amount_columns = (
        "unit_price",
        "unit_cost",
        "gross_revenue",
        "gross_margin",
        "margin_pct",
    )

    def generate_staged_batch(
        day: int, run_ids: list[str], **first_row_overrides
    ) -> list[dict]:
        dt, rows = date(2026, 5, day), []
        for index, order_item_id in enumerate(
            rng.sample(range(len(fact_rows) - 60, len(fact_rows) + 60), 30)
        ):
            row = fact_rows[order_item_id % len(fact_rows)] | {
                "order_item_id": order_item_id,
                "dt": dt,
            }
            row |= {
                name: None if row[name] is None else float(row[name])
                for name in amount_columns
            }
            if index % 3 == 0:
                row |= {
                    "order_date": dt,
                    "gross_revenue": rng.choice([1.005, 0.0, 2.675]),
                    "unit_price": 1.00005,
                }
                row |= {
                    "margin_pct": rng.choice([100.0, -100.0, None]),
                    "customer_tier": None,
                }
            elif row["order_date"] == dt:
                continue
            rows.append(row | {"etl_run_id": run_ids[index % len(run_ids)]})
        rows[0] |= first_row_overrides
        return rows

    return [
        *generate_staged_batch(19, ["run 1"]),
        *generate_staged_batch(20, ["run 2", "run 0", "é"], unit_cost=math.nan),
        *generate_staged_batch(
            21, ["new"], gross_margin=-math.inf, order_date=date(2026, 1, 1)
        ),
        *generate_staged_batch(22, ["new"], gross_revenue=-0.001),
        *generate_staged_batch(23, ["run 4"], margin_pct=100.004),
        *generate_staged_batch(24, ["run 5", "run 3"], unit_price=99999999999999.98),
        *generate_staged_batch(25, ["run 7"], unit_price=1e14),
        *generate_staged_batch(26, ["run 8"], margin_pct=math.nan, gross_revenue=-1.0),
        *(
            row | {"order_date": date(2026, 2, 2)}
            for row in generate_staged_batch(27, ["it's late"])
        ),
        *generate_staged_batch(28, ["run 6"]),
        *generate_staged_batch(29, [""], gross_revenue=1e15),
    ]


def _generate_summary(rng: random.Random) -> list[dict]:
    rows = [
        {
            "summary_date": date(2026, 5, 15) + timedelta(days=rng.randrange(28)),
            "product_category": rng.choice(CATEGORIES),
            "customer_country": rng.choice(COUNTRIES),
            "order_count": rng.randrange(5),
            "units_sold": rng.randrange(9),
            "gross_revenue": Decimal("10.01"),
            "gross_margin": rng.choice([None, Decimal("-2.50")]),
            "avg_order_value": Decimal("5.01"),
            "etl_run_id": "stale",
        }
        for _ in range(150)
    ]
    return rows + rows[:20]


def _generate_run_log(rng: random.Random) -> list[dict]:
    def generate_run_record(run_number: int) -> dict:
        # Daylight saving time starts on this date in some time zones, skipping from 02:00 to 03:00.
        started_at = datetime(2026, 3, 8, 1, rng.choice([30, 59]))
        duration_seconds = rng.choice(
            [None, -1, 0, 7200, 0.000001, rng.uniform(1, 9000)]
        )
        return {
            "run_id": f"run {run_number}",
            "dag_id": rng.choice(["manual", "Manual", "nightly"]),
            "execution_date": date(2025, 5, 31)
            + timedelta(days=rng.choice([0, 1, 2, 3, 4, 200, 365, 366])),
            "started_at": started_at,
            "status": (
                ("SUCCESS", "FAILED", "RUNNING")[run_number % 3]
                if run_number % 11 != 10
                else "success"
            ),
            "finished_at": (
                None
                if duration_seconds is None
                else started_at + timedelta(seconds=duration_seconds)
            ),
            "rows_extracted": rng.choice([None, 5]),
            "rows_loaded": rng.choice([None, 4]),
            "error_message": rng.choice([None, "", "went\nwrong"]),
        }

    return [generate_run_record(run_number) for run_number in range(70)]


def _generate_run_events(rng: random.Random) -> list[dict]:
    events = [
        {
            "event_id": event_id,
            "run_id": f"run {rng.choice([65, rng.randrange(50, 130)])}",
            "event_type": rng.choice(["start", "start", "end", "end", "End", "ping"]),
            "event_time": datetime(2026, 3, 8, 1)
            + timedelta(minutes=30 * rng.randrange(6)),
            "dag_id": rng.choice([None, "manual"]),
            "execution_date": rng.choice([None, date(2026, 6, 1), date(2025, 6, 1)]),
            "status": rng.choice([None, "SUCCESS", "FAILED"]),
            "rows_extracted": rng.choice([None, 9]),
            "rows_loaded": rng.choice([None, 8]),
            "error_message": rng.choice([None, "again"]),
        }
        for event_id in rng.sample(range(1000), 300)
    ]
    return events + events[:60]
