-- Customer name and address after the replacement table, longest damaged text first.
WITH pairs AS (
    SELECT coalesce(list({'b': bad_text, 'g': coalesce(good_text, '')} ORDER BY length(bad_text) DESC, bad_text), []) AS p
    FROM char_fixes WHERE bad_text IS NOT NULL AND bad_text <> ''
),
c AS (SELECT DISTINCT ON (sheet_row) sheet_row, customer_name, address FROM customer_master)
SELECT sheet_row,
    list_reduce(list_prepend({'b': '', 'g': customer_name}, p), lambda acc, x: {'b': '', 'g': replace(acc.g, x.b, x.g)}).g AS customer_name,
    list_reduce(list_prepend({'b': '', 'g': address}, p), lambda acc, x: {'b': '', 'g': replace(acc.g, x.b, x.g)}).g AS address
FROM c CROSS JOIN pairs
