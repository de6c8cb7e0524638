"""The warehouse as one unit: six lazily built tables, and slices of it.

A :class:`Warehouse` holds the four dimensions and two facts.  Tables are
built on first use, so a view that needs only ``fact_orders`` never touches
the geolocation export.  Built from raw exports, every table comes straight
from raw DataFrames, never from another table's output; built from stored
tables, it reads the stored copies.

Slices (:func:`slice_by_states`, :func:`slice_by_half_year`) restrict the two
facts and keep the dimensions whole, so every view recomputes on the slice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.operators import star

TABLE_NAMES = (
    "dim_products",
    "dim_customers",
    "dim_sellers",
    "dim_geography",
    "fact_orders",
    "order_items_detail",
)

# Column order of every warehouse table.
TABLE_COLUMNS: dict[str, tuple[str, ...]] = {
    "dim_products": (
        "product_id",
        "category",
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
    ),
    "dim_customers": (
        "customer_id",
        "customer_unique_id",
        "customer_zip_code_prefix",
        "customer_city",
        "customer_state",
    ),
    "dim_sellers": ("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"),
    "dim_geography": ("zip_code_prefix", "lat", "lng", "city", "state"),
    "fact_orders": star.FACT_ORDER_COLUMNS,
    "order_items_detail": star.ITEM_DETAIL_COLUMNS,
}


class Warehouse:
    """Four dimensions and two facts, each built on first access."""

    def __init__(self, builders: Mapping[str, Callable[[], DataFrame]]) -> None:
        unknown = set(builders) - set(TABLE_NAMES)
        if unknown:
            raise ValueError(f"unknown warehouse table(s): {', '.join(sorted(unknown))}")
        self._builders = dict(builders)
        self._built: dict[str, DataFrame] = {}

    @classmethod
    def from_raw(cls, raw: Mapping[str, DataFrame]) -> Warehouse:
        """Build the star schema from the nine raw exports."""
        return cls(
            {
                "dim_products": lambda: star.dim_products(raw["raw_products"], raw["raw_category_translation"]),
                "dim_customers": lambda: star.dim_customers(raw["raw_customers"]),
                "dim_sellers": lambda: star.dim_sellers(raw["raw_sellers"]),
                "dim_geography": lambda: star.dim_geography(raw["raw_geolocation"]),
                "fact_orders": lambda: star.fact_orders(
                    raw["raw_orders"], raw["raw_order_items"], raw["raw_order_payments"], raw["raw_order_reviews"]
                ),
                "order_items_detail": lambda: star.order_items_detail(raw["raw_order_items"], raw["raw_orders"]),
            }
        )

    @classmethod
    def from_frames(cls, frames: Mapping[str, DataFrame]) -> Warehouse:
        """Wrap already built or stored tables."""
        return cls({name: (lambda df=df: df) for name, df in frames.items()})

    def table(self, name: str) -> DataFrame:
        """The table ``name``, built on first access and reused afterwards."""
        if name not in self._built:
            if name not in self._builders:
                raise KeyError(f"warehouse has no table {name!r}")
            self._built[name] = self._builders[name]()
        return self._built[name]

    def with_tables(self, **frames: DataFrame) -> Warehouse:
        """A warehouse with some tables replaced (used for slices)."""
        builders = dict(self._builders)
        for name, df in frames.items():
            builders[name] = lambda df=df: df
        out = Warehouse(builders)
        out._built = {k: v for k, v in self._built.items() if k not in frames}
        return out

    def tables(self) -> dict[str, DataFrame]:
        """All six tables by name (building any not built yet)."""
        return {name: self.table(name) for name in TABLE_NAMES}

    @property
    def dim_products(self) -> DataFrame:
        """Products with their readable category."""
        return self.table("dim_products")

    @property
    def dim_customers(self) -> DataFrame:
        """Customers with title-cased cities."""
        return self.table("dim_customers")

    @property
    def dim_sellers(self) -> DataFrame:
        """Sellers with title-cased cities."""
        return self.table("dim_sellers")

    @property
    def dim_geography(self) -> DataFrame:
        """One row per zip prefix with median coordinates."""
        return self.table("dim_geography")

    @property
    def fact_orders(self) -> DataFrame:
        """Every order with rollups, delivery and calendar measures."""
        return self.table("fact_orders")

    @property
    def order_items_detail(self) -> DataFrame:
        """Every order line with its order's columns."""
        return self.table("order_items_detail")


# ---------------------------------------------------------------------- slices


def customers_in_states(dim_customers: DataFrame, states: Iterable[str]) -> DataFrame:
    """One row per customer id with a row in one of ``states``: the smallest such state.

    The state filter is a plain ``IN`` list, pushed down to the customer scan.
    """
    wanted = list(states)
    return (
        dim_customers.where(F.col("customer_state").isin(wanted))
        .groupBy("customer_id")
        .agg(F.min("customer_state").alias("customer_state"))
    )


def half_year_bounds(year: int, half: int) -> tuple[str, str]:
    """First and last ``yyyy-MM`` month label of a half-year (1 = Jan-Jun, 2 = Jul-Dec)."""
    if half not in (1, 2):
        raise ValueError("half must be 1 (January-June) or 2 (July-December)")
    first = 1 if half == 1 else 7
    return f"{year:04d}-{first:02d}", f"{year:04d}-{first + 5:02d}"


def in_half_year(month: str, year: int, half: int):
    """Predicate: the ``yyyy-MM`` column ``month`` lies in the half-year (NULL never does)."""
    lo, hi = half_year_bounds(year, half)
    return F.col(month).between(lo, hi)


def slice_by_states(wh: Warehouse, states: Iterable[str]) -> Warehouse:
    """Restrict both facts to customers with a row in ``states``; dimensions stay whole.

    A kept order appears once however many matching customer rows exist
    (left semi join).
    """
    keep = customers_in_states(wh.dim_customers, states).select("customer_id")
    return wh.with_tables(
        fact_orders=wh.fact_orders.join(keep, "customer_id", "left_semi"),
        order_items_detail=wh.order_items_detail.join(keep, "customer_id", "left_semi"),
    )


def slice_by_half_year(wh: Warehouse, year: int, half: int) -> Warehouse:
    """Restrict both facts to purchases in one half-year, each by its own month."""
    return wh.with_tables(
        fact_orders=wh.fact_orders.where(in_half_year("order_month", year, half)),
        order_items_detail=wh.order_items_detail.where(in_half_year("order_month", year, half)),
    )


def slice_warehouse(wh: Warehouse, states: Iterable[str], year: int, half: int) -> Warehouse:
    """Both slices; they commute, so the order does not matter."""
    return slice_by_half_year(slice_by_states(wh, states), year, half)


def filter_by_state(wh: Warehouse, states: Iterable[str]) -> DataFrame:
    """Order rows kept by the state slice, tagged with their (smallest) listed state."""
    tagged = customers_in_states(wh.dim_customers, states)
    return wh.fact_orders.join(tagged, "customer_id").select(
        "order_id", "customer_id", "customer_state", "order_status", "order_month", "total_value"
    )


def filter_by_half_year(wh: Warehouse, year: int, half: int) -> DataFrame:
    """Order rows kept by the half-year slice."""
    return slice_by_half_year(wh, year, half).fact_orders.select(
        "order_id", "customer_id", "order_status", "order_month", "total_value"
    )
