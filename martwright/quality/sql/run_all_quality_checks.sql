WITH results (check_id, check_title, discrepancies) AS (
    SELECT 'NO_DUPLICATES', 'No Duplicates Validation', sum(duplicate_groups)::BIGINT
    FROM ${check_no_duplicates}
    UNION ALL
    SELECT 'FULL_DATA_TRANSFER', 'Full Data Transfer Check', sum(missing_keys)::BIGINT
    FROM ${check_data_transfer}
)
SELECT *, if(discrepancies = 0, 'Completed', 'Pending') AS run_status,
       if(discrepancies = 0, '2026-01-02', '2026-01-01')::TIMESTAMP AS last_executed
FROM results
