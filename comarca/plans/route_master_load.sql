-- Route dimension keyed by (seller, customer, visit day); only the seller code is normalised.
WITH tok AS (
    SELECT sheet_row, stop_order, day_order, agency_code,
        list_filter([COLUMNS(lambda c: c IN ('seller_code','customer_code','visit_day','document','customer_name',
            'address','neighborhood','city','phone','branch_no','email','segment'))],
            lambda x: x NOT IN ('', 'nan', 'N/A', 'n/a', 'NULL', 'null', '-', '#N/A'))[1]
    FROM route_plan
),
coded AS (
    SELECT * REPLACE (nullif(upper(regexp_replace(trim(seller_code), '\.0$', '')), '') AS seller_code) FROM tok
),
firsts AS (
    SELECT seller_code, customer_code, visit_day, arg_min(coded, sheet_row) AS r FROM coded
    WHERE seller_code IS NOT NULL AND customer_code IS NOT NULL AND visit_day IS NOT NULL GROUP BY ALL
)
SELECT seller_code, customer_code, visit_day, r.customer_name, r.address, r.city, r.stop_order, r.day_order, r.agency_code
FROM firsts
