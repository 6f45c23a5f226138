SELECT *, list_transform(
           json_extract(metrics, ['sampleCount', 'errorCount', 'errorPct', 'meanResTime',
                                  'minResTime', 'maxResTime', 'pct1ResTime', 'pct2ResTime',
                                  'pct3ResTime', 'throughput', 'receivedKBytesPerSec',
                                  'sentKBytesPerSec']),
           lambda metric: CASE WHEN json_type(metric) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                               THEN metric::DOUBLE END) AS numbers
FROM ($_statistics_entries)
