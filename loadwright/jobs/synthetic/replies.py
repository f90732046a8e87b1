"""Extract customer records from LLM replies, which should be JSON arrays but are often malformed."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    explode,
    expr,
    inline,
    lit,
    regexp_extract,
    when,
)

from loadwright.functions.json_text import (
    is_strict_json,
    parse_json_objects,
    parse_member_integer,
    parse_member_text,
    extract_object_members,
)
from loadwright.jobs.staging.landings import LANDINGS_TABLE, filter_by_feed
from loadwright.operators.partitioning import repartition_small_scan
from loadwright.scratch import snapshot, temporary_scratch
from loadwright.sources.jdbc import Database
from loadwright.sources.tables import read_table
from loadwright.warehouse import Warehouse

log = logging.getLogger(__name__)

# Maps each output column to its JSON key.
TEXT_KEYS = {
    "customer_id": "CustomerID",
    "first_name": "FirstName",
    "last_name": "LastName",
    "email": "Email",
    "phone_number": "PhoneNumber",
    "join_date": "JoinDate",
    "customer_status": "Status",
}
POINTS_KEY = "LoyaltyPoints"

JSON_ARRAY_PATTERN = r"(?s)\A[^\[]*+(\[.*\])"


def parse_replies(replies_df: DataFrame) -> DataFrame:
    """Add each reply's parse `status` and extracted JSON `objects`.

    A reply is `parsed` if its full text is valid JSON, and `salvaged` if the span between its outermost brackets is.
    Otherwise it is `extraction_failed`, or `no_json` if it has no such span.
    """
    text, span = col("file_text"), col("_span")
    status = (
        when(is_strict_json(text), "parsed")
        .when(coalesce(span, lit("")) == "", "no_json")
        .when(is_strict_json(span), "salvaged")
        .otherwise("extraction_failed")
    )
    document = expr(
        "CASE status WHEN 'parsed' THEN file_text WHEN 'salvaged' THEN _span ELSE '[]' END"
    )
    return (
        replies_df.withColumn("_span", regexp_extract(text, JSON_ARRAY_PATTERN, 1))
        .withColumn("status", status)
        .withColumn("_json", document)
        .withColumn("objects", parse_json_objects(col("_json")))
        .drop("_span", "_json")
    )


def extract_customer_records(parsed_df: DataFrame) -> DataFrame:
    """Return one row per JSON object from `parse_replies`. Missing keys become null, and unknown keys are ignored."""
    members = extract_object_members(col("object"), [*TEXT_KEYS.values(), POINTS_KEY])
    return (
        parsed_df.select("file_id", explode("objects").alias("object"))
        .select("file_id", inline(array(members)))
        .select(
            "file_id",
            *(
                parse_member_text(col(key)).alias(name)
                for name, key in TEXT_KEYS.items()
            ),
            parse_member_integer(col(POINTS_KEY)).alias("loyalty_points"),
        )
    )


def sample_reply_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the JSON parse status and record count of each reply."""
    parsed_df = parse_replies(_read_replies(spark, source_dir))
    return parsed_df.select(
        "file_id", "status", array_size("objects").cast("bigint").alias("record_count")
    )


def sample_records_load(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    destination: Database | str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Extract customer records from the replies, save them as CSV and insert them into the customer table.

    Replies with no records are quarantined with a reason. If no reply has any, the job fails and writes nothing.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    target = warehouse.target("sample_customers", destination)
    with temporary_scratch():
        parsed = snapshot(parse_replies(_read_replies(spark, source_dir)))
        records_df = extract_customer_records(parsed.rows)
        warehouse.stage("sample_customers").export(
            records_df, compression="none", allow_empty=False
        )
        rejected_df = parsed.rows.where("array_size(objects) = 0").selectExpr(
            "file_id",
            "file_path",
            "if(status IN ('parsed', 'salvaged'), 'no_records', status) AS reason",
            "file_text",
        )
        quarantined_count = warehouse.quarantine("sample_replies").append(
            rejected_df, run_id
        )
        inserted_count = target.append(records_df, run_id)
    log.info(
        "inserted %d records into %s and set %d replies aside",
        inserted_count,
        target,
        quarantined_count,
    )
    return target.read()


def _read_replies(spark: SparkSession, source_dir: str) -> DataFrame:
    return filter_by_feed(
        repartition_small_scan(read_table(spark, source_dir, LANDINGS_TABLE)), "sample"
    )
