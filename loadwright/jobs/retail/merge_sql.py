"""DuckDB SQL equivalent of the retail sales merge, built on both the retail and the staging queries."""

from loadwright.jobs.retail.equivalent_sql import FIELDS, TYPED_SALES
from loadwright.jobs.staging.equivalent_sql import VALIDATED_RECORDS

MERGED_RECORDS = f"""
SELECT * FROM (
    SELECT {", ".join(FIELDS)}, 'source' AS origin, inserted_at AS arrived_at FROM ({TYPED_SALES})
    UNION ALL SELECT {", ".join(FIELDS)}, 'stage', landed_at FROM ({VALIDATED_RECORDS}) WHERE good
)
WHERE record_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY record_id
    ORDER BY arrived_at DESC, origin = 'source', {", ".join(f"{name} DESC NULLS LAST" for name in FIELDS[1:])}
) = 1
"""
