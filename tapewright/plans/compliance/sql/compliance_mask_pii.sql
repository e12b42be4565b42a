SELECT * REPLACE (sha256(full_name) AS full_name, sha256(email) AS email)
FROM pii_records
