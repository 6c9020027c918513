-- Per dataset: fetches, failed fetches, last good fetch, current resources, newest stamp, due downloads.
WITH latest AS (
  SELECT dataset, arg_max(fetch_id, (fetched_at, fetch_id)) AS fetch_id FROM portal_manifests GROUP BY dataset
), m AS (
  SELECT p.dataset,
         from_json(body, '{"result": {"resources": [{"url": "VARCHAR", "last_modified": "VARCHAR"}]}}').result.resources AS rs
  FROM portal_manifests p JOIN latest l ON p.fetch_id = l.fetch_id
  WHERE p.status = 200 AND json_valid(p.body)
), e AS (
  SELECT dataset, i - 1 AS pos, rs[i].url AS url, rs[i].last_modified AS last_modified
  FROM m, range(1, len(rs) + 1) t(i)
), cur AS (
  SELECT dataset, url, arg_min(last_modified, pos) AS last_modified FROM e WHERE url IS NOT NULL GROUP BY dataset, url
), s AS (SELECT DISTINCT url, last_modified AS state_stamp FROM landing_state),
due AS (
  SELECT c.dataset, count(*) AS n FROM cur c
  WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.url = c.url)
     OR EXISTS (SELECT 1 FROM s WHERE s.url = c.url AND s.state_stamp IS DISTINCT FROM c.last_modified)
     OR NOT EXISTS (SELECT 1 FROM raw_files r WHERE r.path = c.dataset || '/' || replace(regexp_extract(c.url, '[^/]*$'), '.gz', ''))
  GROUP BY c.dataset
), f AS (
  SELECT dataset, count(*) AS fetches,
         count(*) FILTER (WHERE NOT (status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END)) AS failed_fetches,
         max(fetched_at) FILTER (WHERE status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END) AS last_success_at
  FROM portal_manifests GROUP BY dataset
), c AS (
  SELECT dataset, count(*) AS current_resources, max(last_modified) AS newest_stamp FROM cur GROUP BY dataset
)
SELECT f.dataset, f.fetches, f.failed_fetches, f.last_success_at,
       coalesce(c.current_resources, 0) AS current_resources, c.newest_stamp,
       coalesce(due.n, 0) AS due_resources
FROM f LEFT JOIN c ON c.dataset = f.dataset LEFT JOIN due ON due.dataset = f.dataset
