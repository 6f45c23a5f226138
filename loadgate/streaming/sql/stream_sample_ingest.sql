SELECT DISTINCT * FROM request_samples
