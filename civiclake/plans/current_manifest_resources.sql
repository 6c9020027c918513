-- Distinct URLs listed by each dataset's most recent fetch, at their first position.
WITH latest AS (
  SELECT dataset, arg_max(fetch_id, (fetched_at, fetch_id)) AS fetch_id FROM portal_manifests GROUP BY dataset
), m AS (
  SELECT p.fetch_id, p.dataset,
         from_json(body, '{"result": {"resources": [{"url": "VARCHAR", "last_modified": "VARCHAR"}]}}').result.resources AS rs
  FROM portal_manifests p JOIN latest l ON p.fetch_id = l.fetch_id
  WHERE p.status = 200 AND json_valid(p.body)
), e AS (
  SELECT fetch_id, dataset, CAST(i - 1 AS INTEGER) AS pos, rs[i].url AS url, rs[i].last_modified AS last_modified
  FROM m, range(1, len(rs) + 1) t(i)
)
SELECT dataset, fetch_id, min(pos) AS pos, url, arg_min(last_modified, pos) AS last_modified
FROM e WHERE url IS NOT NULL GROUP BY dataset, fetch_id, url
