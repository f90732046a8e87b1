"""DuckDB SQL equivalents of the impact jobs, computed per event."""

from loadwright.jobs.lineage.equivalent_sql import DOWNSTREAM_OF_JOBS

CHANGED_PATHS = r"""
SELECT DISTINCT *, nullif(regexp_extract(file_path, '([^/]*)\.py$', 1), '') AS stem FROM (
    SELECT event_id,
           regexp_replace(unnest(string_split(changed_list, ',')),
                          '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g') AS file_path,
           'list' AS origin
    FROM change_events
    UNION ALL
    SELECT event_id, unnest(list_concat(c.added, c.modified, c.removed)), 'commits'
    FROM (SELECT event_id, unnest(commits) AS c FROM change_events WHERE coalesce(changed_list, '') = '')
) WHERE file_path <> ''
"""

JOB_MATCHES = f"""
SELECT DISTINCT event_id, asset_id AS job_id, stem, connection_id
FROM ({CHANGED_PATHS}) JOIN catalog_assets ON item_name = stem WHERE is_job AND connection_type = 'scheduler'
"""

ASSET_LINKS = """
SELECT asset_id, coalesce(nullif(item_name, ''), 'Unknown') AS display_name,
       coalesce('https://quality.example/observe/' || CASE asset_group
           WHEN 'pipeline' THEN 'pipeline/' || if(is_transform, 'transformation/', 'task/') || id || '/run'
           WHEN 'data' THEN 'data/' || id || '/measures' END, '#') AS link
FROM (SELECT *, coalesce(redirect_id, 'null') AS id FROM catalog_assets)
"""

IMPACTS = f"""
WITH candidates AS (
    SELECT * FROM ({DOWNSTREAM_OF_JOBS}) JOIN catalog_assets USING (asset_id)
    QUALIFY depth > 1 OR max(depth) OVER (PARTITION BY job_id, item_name) = 1
)
SELECT event_id, stem, asset_id, kind, depth, display_name, link
FROM ({JOB_MATCHES}) JOIN candidates c USING (job_id) JOIN ({ASSET_LINKS}) USING (asset_id)
QUALIFY row_number() OVER (
    PARTITION BY event_id, stem, item_name, c.connection_id, asset_name
    ORDER BY depth > 1, job_id, depth, asset_id
) = 1
"""

IMPACTS_PER_FILE = f"""
SELECT event_id, stem, jobs_matched, count(*) FILTER (kind = 'direct') AS direct_count,
       count(*) FILTER (kind = 'indirect') AS indirect_count
FROM (SELECT event_id, stem, count(*) AS jobs_matched FROM ({JOB_MATCHES}) GROUP BY ALL)
LEFT JOIN ({IMPACTS}) USING (event_id, stem) GROUP BY ALL
"""

IMPACTS_PER_EVENT = f"""
SELECT event_id, coalesce(sum(direct_count), 0)::BIGINT AS total_direct,
       coalesce(sum(indirect_count), 0)::BIGINT AS total_indirect, count(stem) AS files_changed,
       coalesce(sum(jobs_matched), 0)::BIGINT AS jobs_matched, total_direct + total_indirect > 20 AS collapsed
FROM (SELECT DISTINCT event_id FROM change_events) LEFT JOIN ({IMPACTS_PER_FILE}) USING (event_id)
GROUP BY event_id
"""

ASSET_EXPOSURE = f"""
SELECT asset_id, count(DISTINCT event_id) AS event_count,
       count(DISTINCT event_id) FILTER (kind = 'direct') AS direct_event_count,
       count(DISTINCT stem) AS stem_count, max(received_at) AS last_impacted_at
FROM ({IMPACTS}) JOIN change_events USING (event_id) GROUP BY asset_id
"""

MARKDOWN_REPORTS = rf"""
WITH sections AS (
    SELECT event_id, stem, concat(
        '### File: ', stem, e'\n**Job:** ', stem, e'\n\n#### Directly Impacted (', direct_count, e')\n',
        string_agg(line, '' ORDER BY depth, asset_id) FILTER (kind = 'direct'),
        e'\n#### Indirectly Impacted (', indirect_count, e')\n',
        string_agg(line, '' ORDER BY depth, asset_id) FILTER (kind = 'indirect'), e'\n\n'
    ) AS section
    FROM ({IMPACTS_PER_FILE})
    LEFT JOIN (SELECT *, '- [' || display_name || '](' || link || e')\n' AS line FROM ({IMPACTS}))
        USING (event_id, stem)
    GROUP BY event_id, stem, direct_count, indirect_count
)
SELECT event_id, concat(
    e'## Impact Analysis Report\n\n',
    if(collapsed, concat(e'<details>\n<summary><b>Impact Analysis (', total_direct + total_indirect,
        ' total impacts - ', files_changed, e' files changed) - Click to expand</b></summary>\n\n'), ''),
    body, if(collapsed, e'\n</details>', ''),
    e'\n## Summary of Impacts\n- **Total Directly Impacted:** ', total_direct,
    e'\n- **Total Indirectly Impacted:** ', total_indirect, e'\n- **Files Changed:** ', files_changed,
    e'\n- **Jobs Matched:** ', jobs_matched, e'\n'
) AS report
FROM ({IMPACTS_PER_EVENT})
LEFT JOIN (SELECT event_id, string_agg(section, '' ORDER BY stem) AS body FROM sections GROUP BY event_id)
    USING (event_id)
"""
