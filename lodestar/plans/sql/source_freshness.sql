SELECT 'raw_orders' AS source_table, timezone('UTC', MAX(updated_at)) AS max_loaded_at,
    CAST(floor(epoch_us(TIMESTAMPTZ '2025-05-10 00:00:00+00') / 1e6 - epoch_us(MAX(updated_at)) / 1e6) AS BIGINT) AS age_seconds,
    CASE WHEN MAX(updated_at) IS NULL THEN 'error'
        WHEN epoch_us(TIMESTAMPTZ '2025-05-10 00:00:00+00') - epoch_us(MAX(updated_at)) > 172800000000 THEN 'error'
        WHEN epoch_us(TIMESTAMPTZ '2025-05-10 00:00:00+00') - epoch_us(MAX(updated_at)) > 86400000000 THEN 'warn'
        ELSE 'pass' END AS status
FROM raw_orders
