-- Resources of each dataset's latest fetch that are new, restamped or missing from the landing store.
WITH latest AS (
  SELECT dataset, arg_max(fetch_id, (fetched_at, fetch_id)) AS fetch_id FROM portal_manifests GROUP BY dataset
), m AS (
  SELECT p.fetch_id, p.dataset,
         from_json(body, '{"result": {"resources": [{"url": "VARCHAR", "last_modified": "VARCHAR"}]}}').result.resources AS rs
  FROM portal_manifests p JOIN latest l ON p.fetch_id = l.fetch_id
  WHERE p.status = 200 AND json_valid(p.body)
), e AS (
  SELECT dataset, CAST(i - 1 AS INTEGER) AS pos, rs[i].url AS url, rs[i].last_modified AS last_modified
  FROM m, range(1, len(rs) + 1) t(i)
), cur AS (
  SELECT dataset, min(pos) AS pos, url, arg_min(last_modified, pos) AS last_modified
  FROM e WHERE url IS NOT NULL GROUP BY dataset, url
), s AS (SELECT DISTINCT url, last_modified AS state_stamp FROM landing_state),
c AS (
  SELECT cur.*, replace(regexp_extract(url, '[^/]*$'), '.gz', '') AS landing_name FROM cur
)
SELECT dataset, pos, url, last_modified, landing_name, reason FROM (
  SELECT c.*,
         CASE WHEN NOT EXISTS (SELECT 1 FROM s WHERE s.url = c.url) THEN 'new'
              WHEN EXISTS (SELECT 1 FROM s WHERE s.url = c.url AND s.state_stamp IS DISTINCT FROM c.last_modified) THEN 'changed'
              WHEN NOT EXISTS (SELECT 1 FROM raw_files r WHERE r.path = c.dataset || '/' || c.landing_name) THEN 'missing'
         END AS reason
  FROM c
) WHERE reason IS NOT NULL
