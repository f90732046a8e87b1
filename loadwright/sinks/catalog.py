"""Sink for tables in the session catalog, in any format installed on the cluster."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from loadwright.functions.sql_text import literal
from loadwright.operators.counting import RowCounter
from loadwright.sinks.base import Target, align_to_schema

LOAD_PROPERTY_PREFIX = "loadwright.load."
PENDING_PROPERTY = "loadwright.pending"
VERSION_MARKER = ".version-"


class CatalogTable(Target):
    """A catalog table. Use it with a transactional format on storage that lacks atomic renames.

    Each load first records a pending marker and the current row count in the table properties. After a failure,
    the next access compares row counts to determine whether the load committed. This requires a single writer.
    """

    def __init__(
        self, spark: SparkSession, name: str, table_format: str | None = None
    ) -> None:
        self.spark = spark
        self.name = name
        self.table_format = table_format or spark.conf.get("spark.sql.sources.default")

    def __str__(self) -> str:
        return self.name

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def rows_of_load(self, load_id: str) -> int | None:
        self._settle_pending()
        row_count = self._property(LOAD_PROPERTY_PREFIX + load_id)
        return int(row_count) if row_count else None

    def replace(self, rows: DataFrame) -> int:
        """Write `rows` to a new sibling folder, then set it as the table location.

        The table schema is preserved. Old data files are not deleted automatically.
        """
        self.create_if_missing(rows.schema)
        self._settle_pending()
        location_df = self._sql("DESCRIBE TABLE EXTENDED IDENTIFIER(:name)").where(
            "col_name = 'Location'"
        )
        path = f"{location_df.collect()[-1].data_type.partition(VERSION_MARKER)[0]}{VERSION_MARKER}{uuid.uuid4().hex}"
        counter = RowCounter()
        counter.watch(align_to_schema(self._by_name(rows), self.schema())).write.save(
            path, self.table_format
        )
        self._sql(f"ALTER TABLE IDENTIFIER(:name) SET LOCATION {literal(path)}")
        self.spark.catalog.refreshTable(self.name)
        return counter.count

    def _create(self, schema: StructType) -> None:
        self.spark.catalog.createTable(
            self.name, source=self.table_format, schema=schema
        )

    def _write(self, rows: DataFrame, load_id: str) -> int:
        self._settle_pending()
        self._set_properties({PENDING_PROPERTY: f"{self.count()} {load_id}"})
        counter = RowCounter()
        counter.watch(align_to_schema(rows, self.schema())).write.insertInto(self.name)
        self._set_properties(
            {PENDING_PROPERTY: "", LOAD_PROPERTY_PREFIX + load_id: counter.count}
        )
        return counter.count

    def _settle_pending(self) -> None:
        if pending := self._property(PENDING_PROPERTY):
            previous_count, _, load_id = pending.partition(" ")
            self.spark.catalog.refreshTable(self.name)
            added = self.count() - int(previous_count)
            self._set_properties(
                {PENDING_PROPERTY: ""}
                | ({LOAD_PROPERTY_PREFIX + load_id: added} if added > 0 else {})
            )

    def _property(self, key: str) -> str | None:
        property_row = (
            self._sql("SHOW TBLPROPERTIES IDENTIFIER(:name)")
            .where(col("key") == key)
            .first()
        )
        return property_row["value"] if property_row else None

    def _set_properties(self, properties: dict[str, object]) -> None:
        assignments = ", ".join(
            f"{literal(key)} = {literal(str(value))}"
            for key, value in properties.items()
        )
        self._sql(f"ALTER TABLE IDENTIFIER(:name) SET TBLPROPERTIES ({assignments})")

    def _sql(self, statement: str) -> DataFrame:
        return self.spark.sql(statement, {"name": self.name})
