-- Monthly cohorts by first purchase month and their later activity.
WITH staging AS {{sales_file_load}},
months AS (
    SELECT DISTINCT customer_code, date_trunc('month', sale_date)::DATE AS month FROM staging WHERE doc_type = '0'
),
cohorts AS (SELECT customer_code, min(month) AS cohort_month FROM months GROUP BY ALL),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY ALL),
active AS (
    SELECT c.cohort_month, date_diff('month', c.cohort_month, m.month)::INT AS months_after, count(*) AS active
    FROM months m JOIN cohorts c USING (customer_code) GROUP BY ALL
)
SELECT a.cohort_month, a.months_after, a.active, s.cohort_size, a.active / s.cohort_size AS retention
FROM active a JOIN sizes s USING (cohort_month)
