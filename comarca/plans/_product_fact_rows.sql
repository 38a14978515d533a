-- (shared) portal report rows after the row filters, with parsed cells; not merged.
WITH f AS (
    SELECT * FROM product_reports
    WHERE NOT (row_no = 1 AND lower(trim(coalesce(product, ''))) = 'producto')
      AND trim(coalesce(product, '')) <> '' AND NOT contains(lower(coalesce(product, '')), 'total')
      AND trim(coalesce(customer, '')) <> ''
),
s AS (
    SELECT *,
        trim(coalesce(product, '')) AS pt, trim(coalesce(customer, '')) AS ct, trim(coalesce(advisor, '')) AS adv_t,
        list_transform([billed, ordered, short, cost_value, sale_value],
            lambda x: regexp_replace(trim(x), '[\x{00A0}$\s]', '', 'g')) AS nums
    FROM f
),
p AS (
    SELECT *,
        CASE WHEN strpos(pt, '-') > 0 THEN trim(pt[:strpos(pt, '-') - 1]) ELSE pt END AS p_code,
        CASE WHEN strpos(pt, '-') > 0 THEN trim(pt[strpos(pt, '-') + 1:]) ELSE '' END AS p_rest,
        CASE WHEN strpos(ct, '-') > 0 THEN trim(ct[:strpos(ct, '-') - 1]) ELSE ct END AS c_code,
        CASE WHEN strpos(ct, '-') > 0 THEN trim(ct[strpos(ct, '-') + 1:]) ELSE '' END AS c_rest,
        CASE WHEN strpos(adv_t, '-') > 0 THEN trim(adv_t[:strpos(adv_t, '-') - 1]) ELSE adv_t END AS a_code,
        CASE WHEN strpos(adv_t, '-') > 0 THEN trim(adv_t[strpos(adv_t, '-') + 1:]) ELSE '' END AS a_rest,
        list_transform(nums, lambda s: coalesce(TRY_CAST(regexp_replace(
            CASE WHEN contains(s, '.') AND contains(s, ',') THEN replace(replace(s, '.', ''), ',', '.')
                 WHEN contains(s, ',') THEN replace(s, ',', '.') ELSE s END,
            '[^0-9.\-]', '', 'g') AS DECIMAL(18,2)), 0::DECIMAL(18,2))) AS amounts
    FROM s
)
SELECT report_date, source_id, coalesce(order_code, '') AS order_code, p_code AS product_code,
    CASE WHEN p_rest <> '' THEN p_rest ELSE product_name END AS product_name,
    c_code AS customer_code, c_rest AS customer_name, a_code AS advisor_code,
    trim(regexp_replace(a_rest, '\s*\d+$', '')) AS advisor_name,
    nullif(regexp_extract(a_rest, '(\d+)$', 1), '') AS advisor_contact,
    amounts[1] AS billed, amounts[2] AS ordered, amounts[3] AS short, amounts[4] AS cost_value, amounts[5] AS sale_value,
    source_name, branch, source_file, row_no
FROM p
