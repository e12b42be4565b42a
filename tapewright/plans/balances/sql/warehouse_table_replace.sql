SELECT TRY_CAST(regexp_extract(account_number, '^\d{1,18}$') AS BIGINT) AS field_1,
       account_name AS field_2,
       as_of_date::DATE AS field_3,
       balance::DOUBLE AS field_4,
       as_of_date AS field_5
FROM balances
WHERE account_name IS NULL OR length(account_name) <= 50
