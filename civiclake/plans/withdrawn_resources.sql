-- State rows of datasets whose current fetch lists resources but no longer lists them.
WITH latest AS (
  SELECT dataset, arg_max(fetch_id, (fetched_at, fetch_id)) AS fetch_id FROM portal_manifests GROUP BY dataset
), m AS (
  SELECT p.dataset,
         from_json(body, '{"result": {"resources": [{"url": "VARCHAR"}]}}').result.resources AS rs
  FROM portal_manifests p JOIN latest l ON p.fetch_id = l.fetch_id
  WHERE p.status = 200 AND json_valid(p.body)
), cur AS (
  SELECT DISTINCT dataset, r.url AS url FROM (SELECT dataset, unnest(rs) AS r FROM m) WHERE r.url IS NOT NULL
), s AS (
  SELECT DISTINCT dataset, url, last_modified FROM landing_state
  WHERE dataset IN (SELECT dataset FROM cur)
)
SELECT s.dataset, s.url, s.last_modified,
       replace(regexp_extract(s.url, '[^/]*$'), '.gz', '') AS landing_name,
       EXISTS (SELECT 1 FROM raw_files r WHERE r.path = s.dataset || '/' || replace(regexp_extract(s.url, '[^/]*$'), '.gz', '')) AS file_present
FROM s
WHERE NOT EXISTS (SELECT 1 FROM cur WHERE cur.dataset = s.dataset AND cur.url = s.url)
