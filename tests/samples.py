"""Synthetic feeds: a small, hand-verifiable shop and random rows with data quality issues."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal


def at(text: str | None) -> datetime | None:
    return datetime.fromisoformat(text) if text else None


def money(text: str | None) -> Decimal | None:
    return Decimal(text) if text else None


def customer(customer_id, customer_unique_id=None, state=None) -> tuple:
    return customer_id, customer_unique_id, None, None, state


def order(
    order_id,
    customer_id,
    status=None,
    bought=None,
    delivered_at=None,
    estimated_delivery=None,
) -> tuple:
    return (
        order_id,
        customer_id,
        status,
        at(bought),
        None,
        None,
        at(delivered_at),
        at(estimated_delivery),
    )


def item(
    order_id, order_item_id, product_id, price=None, freight=None, seller_id="s1"
) -> tuple:
    return (
        order_id,
        order_item_id,
        product_id,
        seller_id,
        None,
        money(price),
        money(freight),
    )


def payment(order_id, sequence_number, payment_type=None, value=None) -> tuple:
    return order_id, sequence_number, payment_type, None, money(value)


def review(review_id, order_id, score=None, answered_at=None) -> tuple:
    return review_id, order_id, score, None, None, None, at(answered_at)


def small_shop() -> dict[str, list[tuple]]:
    """Return feeds with seven orders, of which o1 to o4 produce five fact rows in total."""
    return {
        "category_translation": [("livros", "books")],
        "customers": [
            customer("c1", "u1", "SP"),
            customer("c1", "u1", "SP"),
            customer("c2", "u1", "RJ"),
            customer("c3", "u3", "SP"),
            customer(None, "u9", "SP"),
        ],
        "sellers": [("s1",)],
        "products": [("p1", "livros"), ("p2", "jogos"), ("p3", None)],
        "orders": [
            order(
                "o1",
                "c1",
                "delivered",
                "2018-01-06 10:15",
                "2018-01-12 08:00",
                "2018-01-10",
            ),
            order(
                "o2",
                "c2",
                "delivered",
                "2018-01-07 23:59",
                "2018-01-15 23:00",
                "2018-01-15",
            ),
            order("o3", "c3", "canceled", "2018-02-01 00:00", None, "2018-02-10"),
            order("o4", "c3", "delivered", "2018-02-02 10:00", "2018-02-05 12:00"),
            order("o5", "c9", "delivered", "2018-03-01 09:00"),
            order("o6", "c1", "created"),
            order("o7", "c1", "created", "2018-02-04 12:00"),
        ],
        "order_items": [
            item("o1", 1, "p1", "100.00", "10.00"),
            item("o1", 2, "p2", "50.00"),
            item("o2", 1, "p1", "20.00", "0.01"),
            item("o3", 1, "p3", "30.00", "5.00"),
            item("o4", 1, "p1", None, "5.00"),
            item("o4", 2, "p9", "9.00", "1.00"),
            item("o5", 1, "p1", "9.00", "1.00"),
            item("o6", 1, "p1", "9.00", "1.00"),
        ],
        "order_payments": [
            payment("o1", 1, "credit_card", "150.00"),
            payment("o1", 2, "voucher", "10.00"),
            payment("o2", 1, "", "20.01"),
            payment("o3", 1, "transfer", "35.00"),
        ],
        "order_reviews": [
            review("r1", "o1", 2, "2018-01-13"),
            review("r2", "o1", 5, "2018-01-14"),
            review("r3", "o1", 1),
            review("r4", "o2", 3, "2018-01-16"),
        ],
    }


def messy_feeds(seed: int) -> dict[str, list[tuple]]:
    """Generate low-cardinality feeds with frequent nulls, duplicates, ties and orphan rows."""
    rng = random.Random(seed)

    def pick_or_null(*choices):
        return None if rng.random() < 0.08 else rng.choice(choices)

    def random_id(prefix: str, cardinality: int) -> str | None:
        return pick_or_null(
            *(f"{prefix}{i}" for i in range(cardinality)), f" {prefix}0", ""
        )

    def random_label(*labels: str) -> str | None:
        # The last two values sort differently by code point than by UTF-16 code unit.
        return pick_or_null(
            *labels * 3,
            f" {labels[0]} ",
            f"{labels[0]}\t",
            labels[0].title(),
            "",
            "Ａ",
            "📦",
        )

    def random_timestamp() -> datetime | None:
        # The start time falls in a DST gap in the test session's time zone.
        start = datetime(2017, 10, 15, 0, 30)
        days = rng.choice([0, 0, 1, 2, 9, 17, 48, 80, 140])
        return pick_or_null(start + timedelta(days, hours=rng.choice([0, 0, 7, 23])))

    def random_amount() -> Decimal | None:
        return pick_or_null(
            *map(Decimal, ["0.00", "0.01", "2.01", "19.90", "-7.35", "98765.43"])
        )

    def random_address() -> tuple:
        return (
            pick_or_null("01000", "01001", "20000", "99999"),
            random_label("sé", "se"),
            random_label("SP", "Total"),
        )

    def random_category() -> str | None:
        return random_label("jogos", "livros", "casa", "unknown")

    def random_coordinate() -> Decimal | None:
        return pick_or_null(Decimal(rng.randint(-300, 300)) / 20)

    def make_customer_row() -> tuple:
        return random_id("c", 30), random_id("u", 40), *random_address()

    def random_export_date() -> date | None:
        return pick_or_null(date(2017, 10, 16), date(2017, 11, 1), date(2018, 1, 3))

    def make_order_row() -> tuple:
        timestamps = (random_timestamp() for _ in range(5))
        return (
            random_id("o", 70),
            random_id("c", 34),
            random_label("canceled", "delivered"),
            *timestamps,
        )

    def make_item_row() -> tuple:
        foreign_keys = random_id("p", 16), random_id("s", 7)
        return (
            random_id("o", 74),
            pick_or_null(1, 2, 3, 4, 5),
            *foreign_keys,
            random_timestamp(),
            random_amount(),
            random_amount(),
        )

    def make_payment_row() -> tuple:
        return (
            random_id("o", 74),
            pick_or_null(1, 2, 3),
            random_label("voucher", "unknown"),
            pick_or_null(1, 6),
            random_amount(),
        )

    def make_review_row() -> tuple:
        comment_fields = random_label("bom"), random_label("ruim", 'a,"b"\nc')
        return (
            random_id("r", 110),
            random_id("o", 74),
            pick_or_null(0, 1, 4, 5, 10),
            *comment_fields,
            random_timestamp(),
            random_timestamp(),
        )

    feed_specs = {
        "category_translation": (
            8,
            lambda: (random_category(), random_label("games", "books")),
        ),
        "customers": (60, make_customer_row),
        "customers_next": (30, make_customer_row),
        "sellers": (20, lambda: (random_id("s", 6), *random_address())),
        "products": (
            40,
            lambda: (
                random_id("p", 14),
                random_category(),
                *(pick_or_null(0, 9) for _ in range(7)),
            ),
        ),
        "orders": (160, make_order_row),
        "order_items": (600, make_item_row),
        "order_payments": (180, make_payment_row),
        "order_reviews": (180, make_review_row),
        "geolocation": (
            40,
            lambda: (
                pick_or_null("01000", "01001", "20000"),
                random_coordinate(),
                random_coordinate(),
            ),
        ),
        "customer_exports": (120, lambda: (*make_customer_row(), random_export_date())),
    }
    feeds = {}
    for name, (row_count, make_row) in feed_specs.items():
        rows = [make_row() for _ in range(row_count)]
        feeds[name] = rows + rng.sample(rows, row_count // 8)
    return feeds
