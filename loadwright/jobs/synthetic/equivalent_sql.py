"""DuckDB SQL equivalents of the reply parsing jobs."""

# DuckDB's parser accepts trailing commas, NaN and Infinity, so check for those outside string literals.
_IS_STRICT_JSON = r"""
json_valid({0}) AND NOT regexp_matches(regexp_replace({0}, '"(?:[^"\\]|\\.)*"', '0', 'g'), '(?i),\s*[\]}}]|nan|inf')
"""

_RESPONSES = f"""
SELECT file_id, status,
       [item for item in if(json_type(document) = 'ARRAY', document -> '$[*]', [document::JSON])
        if json_type(item) = 'OBJECT'] AS objects
FROM (
    SELECT file_id, regexp_extract(file_text, '(?s)\\[.*\\]') AS span,
           CASE WHEN {_IS_STRICT_JSON.format("file_text")} THEN 'parsed'
                WHEN coalesce(span, '') = '' THEN 'no_json'
                WHEN {_IS_STRICT_JSON.format("span")} THEN 'salvaged' ELSE 'extraction_failed' END AS status,
           CASE status WHEN 'parsed' THEN file_text WHEN 'salvaged' THEN span ELSE '[]' END AS document
    FROM landed_files WHERE feed = 'sample'
)
"""

RESPONSE_STATUSES = (
    f"SELECT file_id, status, len(objects) AS record_count FROM ({_RESPONSES})"
)

PARSED_CUSTOMERS = f"""
SELECT file_id, item ->> 'CustomerID' AS customer_id, item ->> 'FirstName' AS first_name,
       item ->> 'LastName' AS last_name, item ->> 'Email' AS email, item ->> 'PhoneNumber' AS phone_number,
       item ->> 'JoinDate' AS join_date, item ->> 'Status' AS customer_status,
       CASE WHEN regexp_full_match((item -> 'LoyaltyPoints')::VARCHAR, '-?[0-9]+|"[0-9]+"')
            THEN TRY_CAST(item ->> 'LoyaltyPoints' AS INTEGER) END AS loyalty_points
FROM (SELECT file_id, unnest(objects) AS item FROM ({_RESPONSES}))
"""
