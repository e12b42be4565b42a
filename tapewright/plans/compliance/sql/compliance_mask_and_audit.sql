-- uses: compliance_mask_pii
SELECT printf('AUD-%s-%06d', batch_id, row_number() OVER (ORDER BY id) - 1) AS audit_id,
       id AS record_id,
       operation_time,
       'mask_pii' AS operation_type,
       'af_service_user' AS user_id,
       batch_id,
       record_count,
       epoch(operation_time::TIMESTAMPTZ) AS timestamp_utc,
       sha256(concat(
           id, full_name, email, strftime(signup_date, '%Y-%m-%d %H:%M:%S'),
           if(isfinite(transaction_amount), transaction_amount, NULL)
       ))[1:16] AS row_checksum,
       'id,full_name,email,signup_date,transaction_amount' AS columns_accessed
FROM (
    SELECT *,
           '2025-07-01T05:00:00+00:00' AS operation_time,
           count(*) OVER () AS record_count,
           sha256(operation_time || record_count)[1:16] AS batch_id
    FROM compliance_mask_pii
)
