-- URLs added, removed or restamped between consecutive successful fetches of a dataset.
WITH m AS (
  SELECT fetch_id, dataset, fetched_at,
         from_json(body, '{"result": {"resources": [{"url": "VARCHAR", "last_modified": "VARCHAR"}]}}').result.resources AS rs
  FROM portal_manifests WHERE status = 200 AND json_valid(body)
), e AS (
  SELECT fetch_id, dataset, fetched_at, i - 1 AS pos, rs[i].url AS url, rs[i].last_modified AS last_modified
  FROM m, range(1, len(rs) + 1) t(i)
), l AS (
  SELECT fetch_id, dataset, fetched_at, url, arg_min(last_modified, pos) AS stamp
  FROM e WHERE url IS NOT NULL GROUP BY ALL
), f AS (
  SELECT DISTINCT fetch_id, dataset, fetched_at FROM l
), links AS (
  SELECT fetch_id, dataset, fetched_at,
         lag(fetch_id) OVER (PARTITION BY dataset ORDER BY fetched_at, fetch_id) AS prev_id
  FROM f
)
SELECT dataset, fetch_id, fetched_at, url, change, old_stamp, new_stamp FROM (
  SELECT k.dataset, k.fetch_id, k.fetched_at, n.url,
         CASE WHEN o.url IS NULL THEN 'added' WHEN o.stamp IS DISTINCT FROM n.stamp THEN 'restamped' END AS change,
         o.stamp AS old_stamp, n.stamp AS new_stamp
  FROM links k JOIN l n ON n.fetch_id = k.fetch_id
  LEFT JOIN l o ON o.fetch_id = k.prev_id AND o.url = n.url
  WHERE k.prev_id IS NOT NULL
  UNION ALL
  SELECT k.dataset, k.fetch_id, k.fetched_at, o.url, 'removed', o.stamp, NULL
  FROM links k JOIN l o ON o.fetch_id = k.prev_id
  WHERE k.prev_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM l n WHERE n.fetch_id = k.fetch_id AND n.url = o.url)
) WHERE change IS NOT NULL
