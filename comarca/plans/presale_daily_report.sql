-- Daily presale board for 2024.
SELECT * FROM {{_presale_board}} WHERE visit_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
