SELECT run_id, row_pos::INTEGER AS row_pos, doc_id, label, samples, error_pct, p90_ms
FROM ($flatten_statistics) JOIN statistics_docs USING (doc_id, run_id)
QUALIFY rank() OVER (PARTITION BY run_id ORDER BY arrived_at DESC, doc_id DESC) = 1
