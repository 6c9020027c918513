-- Listing history per (dataset, url): first and last listing, fetches listing it, latest stamp.
WITH m AS (
  SELECT fetch_id, dataset, fetched_at,
         from_json(body, '{"result": {"resources": [{"url": "VARCHAR", "last_modified": "VARCHAR"}]}}').result.resources AS rs
  FROM portal_manifests WHERE status = 200 AND json_valid(body)
), e AS (
  SELECT fetch_id, dataset, fetched_at, i - 1 AS pos, rs[i].url AS url, rs[i].last_modified AS last_modified
  FROM m, range(1, len(rs) + 1) t(i)
)
SELECT dataset, url, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
       count(DISTINCT fetch_id) AS fetches_listed,
       arg_max(last_modified, (fetched_at, fetch_id, -pos)) AS last_modified
FROM e WHERE url IS NOT NULL GROUP BY dataset, url
