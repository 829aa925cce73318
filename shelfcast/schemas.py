"""Names and schemas of the input and staged tables."""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import Self

SELLING_PRICE = "goods_price"
# The misspelling matches the column name in the source exports.
LIST_PRICE = "orginal_shop_price"
PRICES = (SELLING_PRICE, LIST_PRICE)
ACTIVITY_COUNTS = ("goods_click", "cart_click", "favorites_click", "sales_uv")
CATEGORY_LEVELS = tuple(f"cat_level{level}_id" for level in range(1, 6))
PRODUCT_ATTRIBUTES = (*CATEGORY_LEVELS, "brand_id", "goods_season")


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: name, required columns with SQL types, and an optional non-null key."""

    name: str
    columns: Mapping[str, str]
    key: str | None = None

    @property
    def ddl(self) -> str:
        return ", ".join(f"{column} {dtype}" for column, dtype in self.columns.items())

    def without(self, column: str) -> Self:
        """Return a copy of this table definition without `column`."""
        return replace(
            self, columns={n: dtype for n, dtype in self.columns.items() if n != column}
        )


SALES = Table(
    "goods_sale",
    {
        "data_date": "int",
        "sku_id": "string",
        "goods_num": "bigint",
        SELLING_PRICE: "string",
        LIST_PRICE: "string",
    },
)
ACTIVITY = Table(
    "goods_daily",
    {
        "row_seq": "bigint",
        "data_date": "int",
        "goods_id": "string",
        **dict.fromkeys(ACTIVITY_COUNTS, "bigint"),
        "onsale_days": "int",
    },
)
RELATION = Table(
    "goods_sku_relation", {"sku_id": "string", "goods_id": "string"}, key="sku_id"
)
INFO = Table(
    "goods_info",
    {
        "goods_id": "string",
        **dict.fromkeys(CATEGORY_LEVELS, "bigint"),
        "brand_id": "string",
        "goods_season": "int",
    },
    key="goods_id",
)
TARGETS = Table("forecast_targets", {"sku_id": "string"}, key="sku_id")
INPUT_TABLES = (SALES, ACTIVITY, RELATION, INFO, TARGETS)

_WEEK_TAG_COLUMNS = {"data_date": "date", "own_week": "int"}
STAGED_SALES = Table("staged_sales", {**SALES.columns, **_WEEK_TAG_COLUMNS})
STAGED_ACTIVITY = Table("staged_activity", {**ACTIVITY.columns, **_WEEK_TAG_COLUMNS})
