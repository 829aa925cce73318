"""Small synthetic retail dataset that mixes edge-case rows with normal history."""

import random

from tests.support import day, make_product_row, make_sale_row, make_weekly_sale_rows

SPECIAL_CHARS_ID = 'set 27",b größe 套装'
EXAMPLE_SERIES = [5, 3, 0, 8, 2, 0, 0, 4, 10, 10, 10, 10, 10, 10, 10]

# Synthetic values that are intentionally malformed.
BAD_DATES = [
    0,
    -20180316,
    180316,
    20180230,
    20170229,
    20171301,
    20180100,
    99999999,
    201803160,
]
BAD_PRICES = [
    " ",
    "tbd",
    "¥59",
    "５９.００",
    "1e3",
    ".5",
    "5.",
    "+5",
    "1.23456",
    '59 "net"',
    "5 9",
]

INFO = [
    make_product_row("coat", season=4),
    make_product_row("shirt", season=2),
    make_product_row("mug", (2, 7, -1, -1, -1), brand=None, season=None),
    make_product_row("lamp", (2, 7, None, -1, -1), brand="other", season=5),
    make_product_row("blank", (None,) * 5, season=1),
    make_product_row("returned", (3, 8, 9, 10, 11), season=3),
    make_product_row("new shirt", season=2),
    make_product_row("new lamp", (2, 7, None, -1, -1)),
    make_product_row("pioneer", (9, 9, 9, 9, 9)),
    make_product_row("without skus", season=7),
]
RELATION = [
    *((f"coat-{size}", "coat") for size in "SML"),
    *((f"shirt-{number}", "shirt") for number in range(12)),
    ("worked", "shirt"),
    (SPECIAL_CHARS_ID, "mug"),
    ("long ago", "mug"),
    ("future", "mug"),
    ("undated", "lamp"),
    ("unpriced", "lamp"),
    ("blank-1", "blank"),
    ("sold", "returned"),
    ("sent back", "returned"),
    ("coat-XL", "coat"),
    ("new shirt-1", "new shirt"),
    ("new lamp-1", "new lamp"),
    ("pioneer-1", "pioneer"),
    ("orphan", "unknown product"),
    ("no product", None),
]
TARGETS = [(sku,) for sku, _ in RELATION if sku not in ("coat-L", "shirt-0")]
TARGETS += [("unmapped",), ("nowhere else",)]


def _build_sales_rows():
    rng = random.Random(1)
    skus = [sku for sku, goods_id in RELATION[:15]]
    skus += [
        SPECIAL_CHARS_ID,
        "blank-1",
        "orphan",
        "no product",
        "unmapped",
        "coat-s",
        " coat-S",
        None,
    ]
    rows = [
        make_sale_row(
            sku,
            week,
            rng.choice([1, 1, 2, 3, 7, 0, -1, None]),
            rng.choice(["59", "59.00", " 63.2 ", "1,299.50", "0", "-4.0001", None]),
            rng.choice(["70", "1,400"]),
            rng.randrange(7),
        )
        for sku in skus
        for week in rng.choices(range(-1, 60), k=rng.choice([4, 30, 90]))
    ]
    rows += rows[::9] + rows[::27]
    rows += make_weekly_sale_rows("worked", EXAMPLE_SERIES)
    rows += [
        make_sale_row("long ago", 40),
        make_sale_row("future", -1),
        make_sale_row("sold", 3, 2),
        make_sale_row("sent back", 3, -2),
    ]
    rows += [
        (bad_date, sku, 4, "8", "9")
        for bad_date in [None, *BAD_DATES]
        for sku in ("undated", "coat-S")
    ]
    rows += [
        make_sale_row("unpriced", 2, 1, bad_price, bad_price)
        for bad_price in [None, "", *BAD_PRICES]
    ]
    rows.append((None,) * 5)
    rng.shuffle(rows)
    return rows


def _build_activity_rows():
    rng = random.Random(2)

    def sample_count():
        return rng.choice([0, 1, 5, 40, None])

    rows = [
        (
            day(0, days_ago),
            goods_id,
            *(sample_count() for _ in range(4)),
            rng.choice([500 - days_ago] * 8 + [0]),
        )
        for goods_id in [
            "coat",
            "shirt",
            "mug",
            "unknown product",
            "without skus",
            "COAT",
            None,
        ]
        for days_ago in rng.choices(range(-3, 420), k=150)
    ]
    rows += rows[::11]
    rows += [(bad_date, "coat", 1, 1, 1, 1, 3) for bad_date in [None, *BAD_DATES]]
    rows += [
        (day(1), "coat", 2**32 + 7, 0, -1, 2, -1),
        (day(30), "blank", 1, 1, 1, 1, -2),
    ]
    rng.shuffle(rows)
    first_rows = [(day(2), "mug", 1, 1, 1, 1, None), (20180230, "lamp", 1, 1, 1, 1, 10)]
    numbered_rows = [(3 * index, *row) for index, row in enumerate(first_rows + rows)]
    rng.shuffle(numbered_rows)
    return numbered_rows


TABLES = {
    "goods_sale": _build_sales_rows(),
    "goods_daily": _build_activity_rows(),
    "goods_sku_relation": RELATION,
    "goods_info": INFO,
    "forecast_targets": TARGETS,
}
