WITH listings AS (
    SELECT listing_id, http_status,
           CASE WHEN http_status = 200 AND json_valid(body) THEN
               CASE WHEN json_type(body, '/artifacts') = 'ARRAY' THEN body -> '/artifacts' END
           END AS artifacts
    FROM artifact_listings
), entries AS (
    SELECT listing_id, entry.key::INTEGER AS pos,
           CASE WHEN json_type(value, '/id') LIKE '%BIGINT'
                THEN TRY_CAST(value ->> '/id' AS BIGINT) END AS artifact_id,
           CASE WHEN json_type(value, '/name') = 'VARCHAR' THEN value ->> '/name' END AS name,
           CASE WHEN json_type(value, '/size_in_bytes') LIKE '%BIGINT'
                THEN TRY_CAST(value ->> '/size_in_bytes' AS BIGINT) END AS size_bytes,
           CASE WHEN json_type(value, '/expired') = 'BOOLEAN'
                THEN (value ->> '/expired')::BOOLEAN END AS expired
    FROM listings, json_each(artifacts) entry
)
SELECT listing_id, pos, artifact_id, name, size_bytes, expired,
       coalesce(pos = min(pos) FILTER (name = 'jmeter-html-reports') OVER (PARTITION BY listing_id),
                false) AS is_chosen,
       CASE WHEN http_status IS DISTINCT FROM 200 THEN 'HTTP_ERROR'
            WHEN artifacts IS NULL THEN 'NO_LIST'
            WHEN pos IS NULL THEN 'EMPTY_LIST' END AS error
FROM listings LEFT JOIN entries USING (listing_id)
