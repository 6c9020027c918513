-- Download replies per dataset (of the manifests listing the URL) and HTTP status.
WITH m AS (
  SELECT dataset,
         from_json(body, '{"result": {"resources": [{"url": "VARCHAR"}]}}').result.resources AS rs
  FROM portal_manifests WHERE status = 200 AND json_valid(body)
), owners AS (
  SELECT DISTINCT dataset, r.url AS url FROM (SELECT dataset, unnest(rs) AS r FROM m) WHERE r.url IS NOT NULL
)
SELECT o.dataset, f.status, count(*) AS replies, count(DISTINCT f.url) AS urls,
       count(*) FILTER (WHERE octet_length(f.body) = 0) AS empty_bodies
FROM resource_fetches f LEFT JOIN owners o ON o.url = f.url
GROUP BY o.dataset, f.status
