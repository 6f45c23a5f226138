SELECT artifact_id, name, size_bytes, expired,
       min(fetched_at) OVER artifact AS first_seen, max(fetched_at) OVER artifact AS last_seen,
       count(DISTINCT listing_id) OVER artifact AS listings,
       'artifacts/' || artifact_id || '/zip'
           IN (SELECT archive_path FROM report_archives WHERE http_status = 200) AS downloaded
FROM ($read_artifacts) JOIN artifact_listings USING (listing_id)
WHERE artifact_id IS NOT NULL
WINDOW artifact AS (PARTITION BY artifact_id)
QUALIFY row_number() OVER (artifact ORDER BY fetched_at DESC, listing_id DESC, pos) = 1
