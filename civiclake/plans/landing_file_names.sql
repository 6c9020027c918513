-- Landing name and gunzip flag of every distinct listed URL.
WITH m AS (
  SELECT unnest(from_json(body, '{"result": {"resources": [{"url": "VARCHAR"}]}}').result.resources) AS r
  FROM portal_manifests WHERE status = 200 AND json_valid(body)
)
SELECT DISTINCT r.url AS url,
       replace(regexp_extract(r.url, '[^/]*$'), '.gz', '') AS landing_name,
       suffix(r.url, '.gz') AS decompress
FROM m WHERE r.url IS NOT NULL
