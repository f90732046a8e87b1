"""Generate six related synthetic customer tables with configurable row counts."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, upper

from loadwright.errors import SpecError
from loadwright.functions.draws import Draws
from loadwright.jobs.customers import domain
from loadwright.jobs.synthetic.values import (
    random_email,
    phone_number,
    random_name,
    random_word,
)
from loadwright.operators.batches import timestamp_ntz_literal
from loadwright.operators.profiling import per_table
from loadwright.session import (
    run_concurrently,
    get_rows_per_task,
    get_shuffle_partitions,
)
from loadwright.sinks.folder import FolderTable
from loadwright.sources.jdbc import Database
from loadwright.sources.tables import read_table
from loadwright.warehouse import Warehouse

log = logging.getLogger(__name__)

# The source table for each entity. Stages are inserted in order, so parent rows exist before their children.
GENERATION_STAGES = (
    {"customers": "crm_customers"},
    {
        "addresses": "customer_addresses",
        "orders": "customer_orders",
        "tickets": "support_tickets",
    },
    {"payments": "customer_payments", "order_items": "order_items"},
)

# The job's summary schema and each entity's expressions for it; "NULL" where a column does not apply.
SUMMARY_COLUMN_TYPES = {
    "row_id": "string",
    "parent_id": "string",
    "label": "string",
    "amount": "decimal(12,2)",
    "units": "int",
    "event_date": "date",
}
SUMMARY_EXPRESSIONS = {
    "customers": (
        "customer_id",
        "NULL",
        "customer_status",
        "NULL",
        "loyalty_points",
        "join_date",
    ),
    "addresses": ("address_id", "customer_id", "NULL", "NULL", "NULL", "NULL"),
    "orders": (
        "order_id",
        "customer_id",
        "order_status",
        "total_amount",
        "NULL",
        "order_date",
    ),
    "tickets": (
        "ticket_id",
        "customer_id",
        "issue_type",
        "NULL",
        "NULL",
        "ticket_date",
    ),
    "payments": (
        "payment_id",
        "order_id",
        "payment_method",
        "payment_amount",
        "NULL",
        "payment_date",
    ),
    "order_items": (
        "order_item_id",
        "order_id",
        "NULL",
        "price_per_item",
        "quantity",
        "NULL",
    ),
}

STREET_SUFFIXES = ("Street", "Road", "Avenue", "Lane", "Way")
TICKET_SUBJECTS = (
    "The app",
    "My invoice",
    "The delivery",
    "My account",
    "The last payment",
    "The website",
)
TICKET_COMPLAINTS = (
    "does not work.",
    "is wrong.",
    "is late.",
    "cannot be found.",
    "needs a second look.",
)


def generate_row_ids(spark: SparkSession, count: int) -> DataFrame:
    """Generate `id` from 0 to `count` - 1. Partitions scale with `count`, up to the shuffle partition count."""
    return spark.range(
        count,
        numPartitions=min(
            count // get_rows_per_task(spark) + 1, get_shuffle_partitions(spark)
        ),
    )


@dataclass(frozen=True)
class SyntheticDataGenerator:
    """Generates `sizes[entity]` rows per entity, deterministically from the seed, `as_of` date and row number.

    Each child row samples a parent row number and recomputes that row's id, so foreign keys are valid without a join,
    a shuffle or a list of ids.
    """

    spark: SparkSession
    sizes: Mapping[str, int]
    seed: int
    as_of: date

    def customers(self) -> DataFrame:
        sampler = self._draws("customers")
        first_name = random_name(sampler, "first name", 2)
        last_name = random_name(sampler, "last name")
        return self._table(
            "customers",
            customer_id=sampler.uuid("id"),
            first_name=first_name,
            last_name=last_name,
            email=random_email(sampler, first_name, last_name),
            phone_number=phone_number(sampler),
            join_date=self._day(sampler, months=24),
            customer_status=sampler.choice("status", domain.CUSTOMER_STATUSES),
            loyalty_points=sampler.integer("points", *domain.LOYALTY_POINTS_RANGE).cast(
                "int"
            ),
        )

    def addresses(self) -> DataFrame:
        sampler = self._draws("addresses")
        house_number = sampler.integer("house", 1, 9999)
        return self._table(
            "addresses",
            address_id=sampler.uuid("id"),
            customer_id=self._parent("addresses", "customers"),
            street=concat_ws(
                " ",
                house_number,
                random_name(sampler, "street"),
                sampler.choice("kind", STREET_SUFFIXES),
            ),
            city=random_name(sampler, "city"),
            state_code=upper(random_word(sampler, "state", 1)),
            postal_code=sampler.digits("postal code", 5),
            country=random_name(sampler, "country", 2),
        )

    def orders(self) -> DataFrame:
        sampler = self._draws("orders")
        return self._table(
            "orders",
            order_id=sampler.uuid("id"),
            customer_id=self._parent("orders", "customers"),
            order_date=self._day(sampler, months=12),
            order_status=sampler.choice("status", domain.ORDER_STATUSES),
            total_amount=sampler.amount("amount", *domain.ORDER_AMOUNT_RANGE),
        )

    def tickets(self) -> DataFrame:
        sampler = self._draws("tickets")
        description_parts = [
            sampler.choice("subject", TICKET_SUBJECTS),
            sampler.choice("complaint", TICKET_COMPLAINTS),
        ]
        return self._table(
            "tickets",
            ticket_id=sampler.uuid("id"),
            customer_id=self._parent("tickets", "customers"),
            issue_type=sampler.choice("issue", domain.ISSUE_TYPES),
            description=concat_ws(" ", *description_parts),
            ticket_date=self._day(sampler, months=6),
            resolution_status=sampler.choice("resolution", domain.RESOLUTION_STATUSES),
        )

    def payments(self) -> DataFrame:
        sampler = self._draws("payments")
        return self._table(
            "payments",
            payment_id=sampler.uuid("id"),
            order_id=self._parent("payments", "orders"),
            payment_date=self._day(sampler, months=6),
            payment_amount=sampler.amount("amount", *domain.PAYMENT_AMOUNT_RANGE),
            payment_method=sampler.choice("method", domain.PAYMENT_METHODS),
        )

    def order_items(self) -> DataFrame:
        sampler = self._draws("order_items")
        return self._table(
            "order_items",
            order_item_id=sampler.uuid("id"),
            order_id=self._parent("order_items", "orders"),
            product_name=random_word(sampler, "product"),
            quantity=sampler.integer("quantity", *domain.ITEM_QUANTITY_RANGE).cast(
                "int"
            ),
            price_per_item=sampler.amount("price", *domain.ITEM_PRICE_RANGE),
        )

    def tables(self) -> dict[str, DataFrame]:
        builders = (
            self.customers,
            self.addresses,
            self.orders,
            self.tickets,
            self.payments,
            self.order_items,
        )
        return {build.__name__: build() for build in builders}

    def _draws(self, entity: str) -> Draws:
        return Draws(f"{self.seed}/{self.as_of}/{entity}")

    def _day(self, sampler: Draws, months: int) -> Column:
        return sampler.day_within("day", months, self.as_of).cast("string")

    def _parent(self, child: str, parent: str) -> Column:
        if self.sizes[child] and not self.sizes[parent]:
            raise SpecError(f"{child} cannot be generated without any {parent}")
        parent_row_number = self._draws(child).integer(
            "parent", 0, max(self.sizes[parent] - 1, 0)
        )
        return self._draws(parent).uuid("id", parent_row_number)

    def _table(self, entity: str, **columns: Column) -> DataFrame:
        ids_df = generate_row_ids(self.spark, self.sizes[entity])
        return ids_df.withColumns(
            {**columns, "inserted_at": timestamp_ntz_literal(self.as_of)}
        ).drop("id")


def source_population(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    row_counts: Mapping[str, int] | None = None,
    seed: int = 0,
    as_of: date = date(2025, 12, 31),
    destination: Database | str | None = None,
) -> DataFrame:
    """Generate six related customer tables with valid foreign keys, insert them, and list the new rows.

    Entities omitted from `row_counts` default to the row count of the source customer table. The load is
    idempotent for a given `seed` and `as_of`; changing either appends new rows.
    """
    entity_counts = dict(row_counts or {})
    if unknown := entity_counts.keys() - SUMMARY_EXPRESSIONS.keys():
        raise SpecError(f"unknown kinds of rows: {', '.join(sorted(unknown))}")
    if len(entity_counts) < len(SUMMARY_EXPRESSIONS):
        entity_counts = (
            dict.fromkeys(
                SUMMARY_EXPRESSIONS,
                read_table(spark, source_dir, "crm_customers").count(),
            )
            | entity_counts
        )
    warehouse = Warehouse(spark, warehouse_dir)
    generated_dfs = SyntheticDataGenerator(spark, entity_counts, seed, as_of).tables()
    load_id = f"population-{seed}-{as_of}"
    inserted_dfs = {}

    def insert(entity: str, table: str) -> DataFrame:
        target = warehouse.target(table, destination)
        log.info(
            "inserted %d rows into %s",
            target.append(generated_dfs[entity], load_id),
            table,
        )
        # Only folder tables store each load separately. For other targets, the same rows are regenerated.
        can_read_load = isinstance(target, FolderTable) and load_id in target.load_ids()
        return target.read_load(load_id) if can_read_load else generated_dfs[entity]

    for stage in GENERATION_STAGES:
        inserts = [partial(insert, entity, table) for entity, table in stage.items()]
        inserted_dfs.update(zip(stage, run_concurrently(spark, inserts), strict=True))
    return per_table(
        {
            entity: _select_summary_columns(inserted_dfs[entity], exprs)
            for entity, exprs in SUMMARY_EXPRESSIONS.items()
        }
    )


def _select_summary_columns(df: DataFrame, exprs: tuple[str, ...]) -> DataFrame:
    column_specs = zip(exprs, SUMMARY_COLUMN_TYPES.items(), strict=True)
    return df.selectExpr(
        *(
            f"cast({expr} AS {data_type}) AS {name}"
            for expr, (name, data_type) in column_specs
        )
    )
