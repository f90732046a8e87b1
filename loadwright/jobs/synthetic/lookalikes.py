"""Generate synthetic customers that follow the distributions of existing ones without copying any record."""

from __future__ import annotations

import json
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    date_from_unix_date,
    explode,
    from_json,
    isnotnull,
    lit,
    percentile,
    rint,
    trim,
    unix_date,
)

from loadwright.errors import MissingInputError
from loadwright.functions.conversions import NULL_TOKENS, parse_strict_date
from loadwright.functions.draws import Draws
from loadwright.jobs.customers.domain import (
    ATTRIBUTES,
    CUSTOMER_STATUSES,
    LOYALTY_POINTS_RANGE,
)
from loadwright.jobs.customers.versions import read_customers
from loadwright.jobs.synthetic.population import generate_row_ids
from loadwright.jobs.synthetic.values import random_email, phone_number, random_name
from loadwright.operators.ordering import OrderedGroups
from loadwright.operators.profiling import union_all
from loadwright.scratch import snapshot
from loadwright.warehouse import Warehouse

IDENTIFIER_COLUMNS = ("customer_id", "email", "phone_number")
NAME_COLUMNS = ("first_name", "last_name")
QUANTILE_STEPS = 200
# Rarer names could identify an individual, so they are excluded from the model.
MIN_NAME_FREQUENCY = 3
GOLDEN_RATIO = 0.6180339887498949


@dataclass(frozen=True)
class CustomerModel:
    """Row counts and quantiles of loyalty points and join dates per status, plus all sufficiently common names.

    Names stay in a lookup DataFrame of `kind`, `name` and a 1-based `number`, the join key for sampling.
    """

    statuses: list[Row]
    names: DataFrame
    name_counts: dict[str, int]

    @classmethod
    def learn(cls, customers_df: DataFrame) -> CustomerModel:
        """Fit on rows with a valid status, points and join date. Raise `MissingInputError` if there are none."""
        valid_df = customers_df.withColumn(
            "join_day", unix_date(parse_strict_date("join_date"))
        ).where(
            col("customer_status").isin(*CUSTOMER_STATUSES)
            & col("loyalty_points").between(*LOYALTY_POINTS_RANGE)
            & isnotnull("join_day")
        )
        # Exact percentiles keep one counter per distinct value: at most 5,001 for points, or one per calendar day.
        probabilities = _large_literal(
            [step / QUANTILE_STEPS for step in range(QUANTILE_STEPS + 1)],
            "array<double>",
        )
        status_stats_df = valid_df.groupBy("customer_status").agg(
            F.count("*").alias("size"),
            percentile("loyalty_points", probabilities).alias("points"),
            percentile("join_day", probabilities).alias("days"),
        )
        status_stats = sorted(status_stats_df.collect())
        if not status_stats:
            raise MissingInputError("there are no valid customer rows to learn from")
        common_names_df = (
            valid_df.unpivot("customer_id", list(NAME_COLUMNS), "kind", "name")
            .where(~trim("name").isin(*NULL_TOKENS))
            .groupBy("kind", "name")
            .agg(count_distinct("customer_id").alias("bearers"))
            .where(col("bearers") >= MIN_NAME_FREQUENCY)
        )
        ordered = OrderedGroups.of(
            snapshot(common_names_df).rows, ["kind"], ["name"]
        ).with_running_total("number", lit(1))
        names_df = snapshot(ordered.rows.drop("bearers")).rows
        return cls(
            status_stats, names_df, dict(names_df.groupBy("kind").count().collect())
        )

    @property
    def training_rows(self) -> int:
        return sum(status.size for status in self.statuses)

    def draw(self, ids_df: DataFrame, sampler: Draws) -> DataFrame:
        """Sample one customer for each `id` in `ids_df`."""
        # Multiples of the golden ratio cover the unit interval evenly, so even small samples keep the status proportions.
        position = col("id") * GOLDEN_RATIO % 1 * self.training_rows
        upper_bounds = list(accumulate(status.size for status in self.statuses))
        stratum = sum(
            ((position >= bound).cast("int") for bound in upper_bounds[:-1]), lit(0)
        )
        customers_df = ids_df.withColumn("stratum", stratum)
        for name_column in NAME_COLUMNS:
            customers_df = self._with_name(customers_df, sampler, name_column)
        statuses = lit([status.customer_status for status in self.statuses])
        return customers_df.withColumns(
            {
                "customer_id": sampler.uuid("id"),
                "email": random_email(sampler, col("first_name"), col("last_name")),
                "phone_number": phone_number(sampler),
                "join_date": date_from_unix_date(self._value(sampler, "days")).cast(
                    "string"
                ),
                "customer_status": statuses[col("stratum")],
                "loyalty_points": self._value(sampler, "points"),
            }
        )

    def _with_name(
        self, customers_df: DataFrame, sampler: Draws, name_column: str
    ) -> DataFrame:
        if name_column not in self.name_counts:
            return customers_df.withColumn(
                name_column, random_name(sampler, name_column)
            )
        names_df = self.names.where(col("kind") == name_column).select(
            "number", col("name").alias(name_column)
        )
        sampled_df = customers_df.withColumn(
            "number", sampler.integer(name_column, 1, self.name_counts[name_column])
        )
        return sampled_df.join(names_df, "number").drop("number")

    def _value(self, sampler: Draws, measure: str) -> Column:
        """Sample from the stratum's distribution by interpolating randomly between two adjacent quantiles."""
        quantiles = _large_literal(
            [status[measure] for status in self.statuses], "array<array<double>>"
        )[col("stratum")]
        step = sampler.integer(f"{measure} step", 0, QUANTILE_STEPS - 1)
        low, high = quantiles[step], quantiles[step + 1]
        return rint(low + (high - low) * sampler.fraction(measure)).cast("int")


def lookalike_customers(
    customers_df: DataFrame, seed: int, count: int | None = None
) -> DataFrame:
    """Generate `count` synthetic customers, defaulting to the number of valid training rows.

    Rows that collide with an existing id, email or phone number are resampled until no collisions remain.
    """
    model = CustomerModel.learn(customers_df)
    identifier = explode(array(*IDENTIFIER_COLUMNS)).alias("identifier")
    existing_identifiers_df = customers_df.select(identifier).distinct()
    pending_df = generate_row_ids(
        customers_df.sparkSession, model.training_rows if count is None else count
    )
    accepted_dfs = []
    while True:
        sampled_df = model.draw(
            pending_df, Draws(f"lookalike/{seed}/{len(accepted_dfs)}")
        )
        collisions = snapshot(
            sampled_df.select("id", identifier)
            .join(existing_identifiers_df, "identifier")
            .select("id")
            .distinct()
        )
        accepted_dfs.append(
            sampled_df.join(collisions.rows, "id", "left_anti")
            if collisions.count
            else sampled_df
        )
        if not collisions.count:
            return union_all(accepted_dfs).select("customer_id", *ATTRIBUTES)
        pending_df = collisions.rows


def learned_sample_customers(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    seed: int = 0,
    count: int | None = None,
) -> DataFrame:
    """Generate plausible customers that resemble the real ones, without their identifiers, and save them as CSV."""
    generated_df = lookalike_customers(read_customers(spark, source_dir), seed, count)
    Warehouse(spark, warehouse_dir).stage("lookalike_customers").export(
        generated_df, compression="none"
    )
    return generated_df


def _large_literal(value: list, data_type: str) -> Column:
    """Build a large literal from a single JSON string, which the optimizer constant-folds."""
    return from_json(lit(json.dumps(value)), data_type)
