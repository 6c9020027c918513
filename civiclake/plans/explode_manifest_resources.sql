-- One row per listed resource (non-null url) of every successful fetch with a JSON body.
WITH m AS (
  SELECT fetch_id, dataset, fetched_at,
         from_json(body, '{"result": {"resources": [{"url": "VARCHAR", "last_modified": "VARCHAR"}]}}').result.resources AS rs
  FROM portal_manifests WHERE status = 200 AND json_valid(body)
), e AS (
  SELECT fetch_id, dataset, fetched_at, CAST(i - 1 AS INTEGER) AS pos, rs[i] AS r
  FROM m, range(1, len(rs) + 1) t(i)
)
SELECT fetch_id, dataset, fetched_at, pos, r.url AS url, r.last_modified AS last_modified
FROM e WHERE r.url IS NOT NULL
