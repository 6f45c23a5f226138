SELECT listing_id, run_id, artifact_id, archive_path IS NOT NULL AS on_time,
       (epoch_us(archive.fetched_at) - epoch_us(listing.fetched_at)) / 1e6 AS delay_s
FROM ($read_artifacts)
JOIN artifact_listings listing USING (listing_id)
LEFT JOIN report_archives archive
    ON archive_path = 'artifacts/' || artifact_id || '/zip' AND archive.http_status = 200
   AND epoch_us(archive.fetched_at) - epoch_us(listing.fetched_at) BETWEEN 0 AND 300000000
WHERE is_chosen AND artifact_id IS NOT NULL
