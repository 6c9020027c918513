-- Classification of every download reply.
SELECT url, requested_at, status, CAST(octet_length(body) AS BIGINT) AS body_bytes,
       status = 200 AND octet_length(body) > 0 AS accepted,
       CASE WHEN status <> 200 THEN 'bad_status' WHEN octet_length(body) = 0 THEN 'empty_body' ELSE 'accepted' END AS reason
FROM resource_fetches
