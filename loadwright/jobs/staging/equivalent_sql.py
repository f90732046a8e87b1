"""DuckDB SQL equivalents of the staging inspection and load jobs."""

from loadwright.jobs.retail.equivalent_sql import (
    FIELDS,
    REJECTION_REASONS,
    TYPED_FIELDS,
    is_missing_sql,
    strict_date_sql,
)

# Record 0 is the header.
CSV_RECORDS = r"""
SELECT file_id, file_path, landed_at, generate_subscripts(records, 1) - 1 AS record_no,
       [if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
        for field in regexp_extract_all(unnest(records) || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
FROM (
    SELECT *, [regexp_replace(line, '\r?\n$', '')
               for line in regexp_extract_all(file_text, '(?:"[^"]*"|[^\n])+\n?')
               if line <> chr(13) || chr(10)] AS records
    FROM landed_files WHERE feed = 'retail'
)
"""

VALIDATED_RECORDS = f"""
SELECT file_id, file_path, landed_at, record_no, len(fields) = 11 AND {REJECTION_REASONS} = '' AS good, {TYPED_FIELDS}
FROM (
    SELECT *, {", ".join(f"fields[{n}] AS {name}" for n, name in enumerate(FIELDS, start=1))}
    FROM ({CSV_RECORDS}) WHERE record_no > 0
)
"""

VALID_RECORDS = (
    f"SELECT file_id, {', '.join(FIELDS)} FROM ({VALIDATED_RECORDS}) WHERE good"
)

RECORDS_FROM_VALID_FILES = f"""
SELECT file_id, {", ".join(FIELDS)} FROM ({VALIDATED_RECORDS}) QUALIFY bool_and(good) OVER (PARTITION BY file_id)
"""

FIRST_LANDINGS = """
SELECT * FROM landed_files WHERE feed = 'retail'
QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY landed_at, file_id) = 1
"""

LOAD_AUDIT = f"""
SELECT * EXCLUDE (landed_at), (sum(loaded_rows) OVER in_order - loaded_rows)::BIGINT AS rows_before,
       (sum(loaded_rows) OVER in_order)::BIGINT AS rows_after
FROM (
    SELECT file_id, landed_at, count(good) AS staged_rows, count(*) FILTER (good) AS loaded_rows,
           count(*) FILTER (NOT good) AS rejected_rows, min(record_no) FILTER (NOT good) AS first_bad_record
    FROM landed_files LEFT JOIN ({VALIDATED_RECORDS}) USING (file_id, landed_at)
    WHERE feed = 'retail' GROUP BY ALL
)
WINDOW in_order AS (ORDER BY landed_at, file_id)
"""

MANIFEST = """
SELECT file_path, string_split(file_path, '/')[-1] AS file_name, file_id, feed, landed_at,
       coalesce(strlen(file_text), 0) AS size_bytes, count(*) OVER (PARTITION BY file_path) AS landings,
       suffix(file_path, '.gz') AS is_gzipped
FROM landed_files
QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY landed_at DESC, file_id DESC) = 1
"""

INFERRED_COLUMNS = rf"""
WITH cells AS (
    SELECT file_id, record_no, generate_subscripts(fields, 1)::INTEGER AS column_no, unnest(fields) AS cell
    FROM (
        SELECT * FROM ({CSV_RECORDS})
        QUALIFY len(fields) = first(len(fields)) OVER (PARTITION BY file_id ORDER BY record_no)
    )
)
SELECT file_id, column_no, any_value(cell) FILTER (record_no = 0) AS column_name,
       CASE WHEN count(value) = 0 THEN 'empty'
            WHEN bool_and(regexp_full_match(value, '-?[0-9]{{1,18}}')) THEN 'bigint'
            WHEN bool_and(regexp_full_match(value, '-?[0-9]+(\.[0-9]+)?')) THEN 'double'
            WHEN count({strict_date_sql("value")}) = count(value) THEN 'date'
            ELSE 'string' END AS inferred_type,
       count(value) AS value_count
FROM (SELECT *, CASE WHEN record_no > 0 AND NOT {is_missing_sql("cell")} THEN cell END AS value FROM cells)
GROUP BY file_id, column_no
"""
