-- Each distinct line, with its first arrival and number of copies.
SELECT * EXCLUDE (loaded_at), min(loaded_at) AS loaded_at, count(*) AS copies
FROM order_lines
GROUP BY ALL
