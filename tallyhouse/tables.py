"""Definitions of the source feed tables and the core warehouse tables.

Job-specific tables, such as quarantine tables, are declared alongside their job.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

AMOUNT_TYPE = "decimal(10,2)"
DELIVERED_AMOUNT_TYPE = "decimal(12,2)"
TOTAL_TYPE = "decimal(20,2)"


@dataclass(frozen=True)
class Table:
    """A table's name, schema and storage layout.

    Attributes:
        name: the qualified name, ``schema.table``.
        columns: Spark SQL type by column name, in table order.
        key: the non-null primary key columns that upserts match on.
        partition: the partition column, with one directory per value.
        sorted_by: the column that files are sorted by, enabling data skipping for filters on it.
        hidden: internal columns that are stored with the rows but read only on request.
    """

    name: str
    columns: Mapping[str, str]
    key: Sequence[str] = field(default_factory=list)
    partition: str | None = None
    sorted_by: str | None = None
    hidden: Mapping[str, str] = field(default_factory=dict)

    @property
    def short_name(self) -> str:
        return self.name.rpartition(".")[2]

    @property
    def folder(self) -> str:
        """The table's directory, relative to the warehouse root."""
        return self.name.replace(".", "/")

    @property
    def stored_columns(self) -> dict[str, str]:
        return {**self.columns, **self.hidden}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format ``columns`` as a DDL schema string for Spark readers."""
    return ", ".join(f"{name} {sql_type}" for name, sql_type in columns.items())


ORDER_LINE_COLUMNS = {
    "uniq_id": "string",
    "date_time": "timestamp_ntz",
    "city_id": "bigint",
    "city_name": "string",
    "customer_id": "bigint",
    "first_name": "string",
    "last_name": "string",
    "item_id": "bigint",
    "item_name": "string",
    "quantity": "bigint",
    "payment_amount": AMOUNT_TYPE,
    "status": "string",
}
ORDER_VALUE_COLUMNS = [name for name in ORDER_LINE_COLUMNS if name != "uniq_id"]

# The feed can contain amounts that staging rejects, so it uses a wider decimal type.
DELIVERED_LINE_COLUMNS = {**ORDER_LINE_COLUMNS, "payment_amount": DELIVERED_AMOUNT_TYPE}

INCREMENTS = Table(
    "feed.user_order_log_inc",
    {
        "line_id": "bigint",
        "increment_date": "date",
        "has_status": "boolean",
        "id": "bigint",
        **DELIVERED_LINE_COLUMNS,
    },
)
INCREMENT_FILES = Table(
    "feed.increment_files",
    {"increment_id": "bigint", "increment_date": "date", "header_text": "string"},
)
INCREMENT_LINES = Table(
    "feed.increment_lines",
    {"line_id": "bigint", "increment_id": "bigint", "line_text": "string"},
)

STAGING = Table(
    "staging.user_order_log",
    ORDER_LINE_COLUMNS,
    key=["uniq_id"],
    hidden={"increment_date": "date", "line_id": "bigint"},
)

D_CITY = Table(
    "mart.d_city", {"id": "bigint", "city_id": "bigint", "city_name": "string"}
)
D_CUSTOMER = Table(
    "mart.d_customer",
    {
        "id": "bigint",
        "customer_id": "bigint",
        "first_name": "string",
        "last_name": "string",
        "city_id": "bigint",
    },
)
D_ITEM = Table(
    "mart.d_item", {"id": "bigint", "item_id": "bigint", "item_name": "string"}
)

FACT_VALUE_COLUMNS = {
    "date_id": "int",
    "item_id": "bigint",
    "customer_id": "bigint",
    "city_id": "bigint",
    "quantity": "bigint",
    "payment_amount": AMOUNT_TYPE,
}
F_SALES = Table(
    "mart.f_sales",
    {"id": "bigint", **FACT_VALUE_COLUMNS},
    sorted_by="date_id",
    hidden={"uniq_id": "string"},
)
