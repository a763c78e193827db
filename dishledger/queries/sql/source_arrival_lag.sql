WITH arrivals (source, changed, arrived) AS (
    SELECT source, update_ts, read_ts FROM document_records
    UNION ALL SELECT 'loyalty_outbox', event_ts, max(event_ts) OVER (ORDER BY id) FROM loyalty_outbox
), lags AS (
    SELECT source, changed::DATE AS day, date_diff('second', changed, arrived) AS seconds
    FROM arrivals WHERE changed IS NOT NULL
)
SELECT
    source, day,
    count(*) AS records,
    count(*) FILTER (seconds > 900) AS late_records,
    count(*) FILTER (seconds >= 8 * 86400) AS beyond_lookback,
    max(seconds) AS max_lag_seconds
FROM lags
GROUP BY ALL
