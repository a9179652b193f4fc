"""Registry of marts with their input tables and sort orders."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardmart.marts import customers, finance, merchants
from cardmart.sources.warehouse import Warehouse
from cardmart.tables import (
    DIM_CARD,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_MCC,
    DIM_MERCHANT,
    FACT,
)


@dataclass(frozen=True)
class Mart:
    """A mart's build function, the star schema tables passed to it, and its sort order."""

    build: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    sort_by: tuple[str, ...]
    direction: Callable[[str], Column] = F.desc_nulls_first


MARTS = {
    mart.build.__name__: mart
    for mart in (
        Mart(finance.finance_monthly, (FACT, DIM_DATE), finance.MONTH_KEYS, F.asc),
        Mart(finance.finance_by_state, (FACT, DIM_MERCHANT), ("net_revenue",)),
        Mart(finance.finance_by_category, (FACT, DIM_MCC), ("net_revenue",)),
        Mart(
            customers.customer_ltv, (FACT, DIM_CUSTOMER, DIM_DATE), ("lifetime_spend",)
        ),
        Mart(customers.customer_channel, (FACT, DIM_CUSTOMER), ("online_pct",)),
        Mart(customers.customer_cards, (DIM_CUSTOMER, DIM_CARD), ("total_cards",)),
        Mart(
            customers.suspicious_transactions,
            (FACT, DIM_CUSTOMER, DIM_CARD, DIM_DATE),
            ("full_date",),
        ),
        Mart(
            merchants.merchant_performance,
            (FACT, DIM_MERCHANT, DIM_MCC),
            ("total_transactions",),
        ),
        Mart(
            merchants.industry_growth,
            (FACT, DIM_MCC, DIM_DATE),
            ("yoy_growth_pct",),
            F.desc_nulls_last,
        ),
        Mart(merchants.merchant_errors, (FACT, DIM_MERCHANT), ("error_rate_pct",)),
        Mart(merchants.revenue_by_geography, (FACT, DIM_MERCHANT), ("net_revenue",)),
    )
}


def read_mart(warehouse: Warehouse, name: str) -> DataFrame:
    """Read a stored mart and apply its sort order, since Parquet does not preserve row order."""
    mart = MARTS[name]
    return warehouse.read(f"marts.{name}").orderBy(*map(mart.direction, mart.sort_by))
