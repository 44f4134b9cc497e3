WITH sends AS (
    SELECT token, sender, block_day, min(block_day) OVER (PARTITION BY token, sender) AS cohort_day
    FROM transfers
    WHERE sender != zero_address AND amount::VARCHAR != '0'
),
cohorts AS (SELECT token, cohort_day, count(DISTINCT sender) AS cohort_size FROM sends GROUP BY ALL)
SELECT token, cohort_day, block_day - cohort_day AS days_since, count(DISTINCT sender) AS active_wallets,
    cohort_size, active_wallets / cohort_size AS retention
FROM sends JOIN cohorts USING (token, cohort_day)
GROUP BY token, cohort_day, block_day, cohort_size
