SELECT table_name, total_records,
       if(table_name = 'trx_audit_log', NULL, COLUMNS('_amount$'))
FROM (
    SELECT unnest(['trx_pii_data', 'trx_clear_data', 'trx_audit_log']) AS table_name,
           count(*) AS total_records,
           avg(transaction_amount) FILTER (isfinite(transaction_amount)) AS avg_amount,
           max(transaction_amount) FILTER (isfinite(transaction_amount)) AS max_amount,
           min(transaction_amount) FILTER (isfinite(transaction_amount)) AS min_amount
    FROM pii_records
)
