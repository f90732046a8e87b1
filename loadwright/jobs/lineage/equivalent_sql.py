"""Equivalent DuckDB SQL for the lineage jobs, using brute force over all pairs of connected assets."""

from loadwright.jobs.quality.equivalent_sql import RUN_DECISIONS

EDGES = """
SELECT DISTINCT src, dst FROM (SELECT asset_id AS src, unnest(downstream_ids) AS dst FROM catalog_assets)
WHERE dst IN (SELECT asset_id FROM catalog_assets)
"""

# Shortest distances between all reachable pairs, including each asset to itself at distance 0.
DISTANCES = f"""
WITH RECURSIVE edges AS MATERIALIZED ({EDGES}), walk(origin, node, distance) USING KEY (origin, node) AS (
    SELECT asset_id, asset_id, 0 FROM catalog_assets
    UNION ALL
    SELECT DISTINCT origin, dst, distance + 1 FROM walk JOIN edges ON src = node
    WHERE NOT EXISTS (FROM recurring.walk seen WHERE seen.origin = walk.origin AND seen.node = dst)
)
SELECT * FROM walk
"""

DOWNSTREAM_OF_JOBS = f"""
SELECT origin AS job_id, node AS asset_id, distance AS depth, if(distance = 1, 'direct', 'indirect') AS kind
FROM ({DISTANCES}) WHERE distance BETWEEN 1 AND 3
AND origin IN (SELECT asset_id FROM catalog_assets WHERE is_job)
"""

BLAST_RADIUS = f"""
SELECT origin AS job_id, count(*) - 1 AS reach_count, count(*) FILTER (distance > 3) AS beyond_three,
       count(*) FILTER (distance > 0 AND reached.asset_group = 'report') AS report_count,
       max(distance) AS max_depth
FROM ({DISTANCES})
JOIN catalog_assets job ON job.asset_id = origin JOIN catalog_assets reached ON reached.asset_id = node
WHERE job.is_job GROUP BY origin
"""

ROOT_SOURCES = f"""
SELECT node AS report_id, origin AS root_id, distance, root.item_name AS root_name
FROM ({DISTANCES})
JOIN catalog_assets root ON root.asset_id = origin JOIN catalog_assets report ON report.asset_id = node
WHERE distance > 0 AND report.asset_group = 'report'
  AND origin NOT IN (SELECT dst FROM ({EDGES}) WHERE src <> dst)
"""

BLOCKED_ASSETS = f"""
SELECT node AS asset_id, origin AS blocked_by, distance
FROM ({DISTANCES}) JOIN ({RUN_DECISIONS}) ON job_id = origin WHERE NOT may_run
QUALIFY row_number() OVER (PARTITION BY node ORDER BY distance, origin) = 1
"""

COMPONENTS = f"""
WITH RECURSIVE links AS MATERIALIZED (SELECT src, dst FROM ({EDGES}) UNION SELECT dst, src FROM ({EDGES})),
labels(asset_id, component_id) USING KEY (asset_id) AS (
    SELECT asset_id, asset_id FROM catalog_assets
    UNION ALL
    SELECT dst, min(labels.component_id)
    FROM labels JOIN links ON src = labels.asset_id JOIN recurring.labels held ON held.asset_id = dst
    WHERE labels.component_id < held.component_id GROUP BY dst
)
SELECT asset_id, component_id, count(*) OVER component AS component_size,
       count(*) FILTER (is_job) OVER component AS job_count
FROM labels JOIN catalog_assets USING (asset_id) WINDOW component AS (PARTITION BY component_id)
"""

_STRONGLY_CONNECTED_COMPONENTS = f"""
WITH reach AS MATERIALIZED ({DISTANCES})
SELECT there.origin AS asset_id, min(there.node) AS group_id, count(*) AS size
FROM reach there JOIN reach back ON back.origin = there.node AND back.node = there.origin GROUP BY 1
"""

CYCLES = f"""
SELECT asset_id, group_id AS cycle_id, size AS cycle_size, src IS NOT NULL AS has_self_loop
FROM ({_STRONGLY_CONNECTED_COMPONENTS}) LEFT JOIN ({EDGES}) ON src = asset_id AND dst = asset_id
WHERE size > 1 OR has_self_loop
"""

REBUILD_WAVES = f"""
WITH RECURSIVE members AS MATERIALIZED ({_STRONGLY_CONNECTED_COMPONENTS}), feeds AS MATERIALIZED (
    SELECT DISTINCT a.group_id AS earlier, b.group_id AS later
    FROM ({EDGES}) JOIN members a ON a.asset_id = src JOIN members b ON b.asset_id = dst
    WHERE a.group_id <> b.group_id
), waves(group_id, wave) AS (
    SELECT group_id, 0 FROM members UNION SELECT later, wave + 1 FROM waves JOIN feeds ON earlier = group_id
)
SELECT asset_id, group_id, max(wave) AS wave FROM members JOIN waves USING (group_id) GROUP BY ALL
"""

CRITICALITY = f"""
WITH RECURSIVE shares(giver, taker, share) AS MATERIALIZED (
    SELECT dst, src, 1 / count(*) OVER (PARTITION BY dst) FROM ({EDGES}) WHERE src <> dst
    UNION ALL SELECT asset_id, asset_id, 0 FROM catalog_assets
), scores(step, asset_id, score) AS (
    SELECT 0, asset_id, 1::DOUBLE FROM catalog_assets
    UNION ALL
    SELECT step + 1, taker, 0.15 + 0.85 * sum(score * share)
    FROM scores JOIN shares ON giver = asset_id WHERE step < 20 GROUP BY step, taker
)
SELECT asset_id, score FROM scores WHERE step = 20
"""

JOB_PAGES = """
SELECT asset_id AS job_id, item_name, connection_type, place // 100 AS page_no,
       (place % 100 + 1)::INTEGER AS page_position
FROM (
    SELECT *, row_number() OVER (ORDER BY item_name NULLS LAST, asset_id) - 1 AS place
    FROM catalog_assets WHERE is_job
)
"""

FIRST_JOB_PAGE = (
    f"SELECT job_id, item_name, connection_type FROM ({JOB_PAGES}) WHERE page_no = 0"
)
