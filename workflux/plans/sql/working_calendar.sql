-- Calendar over the override table's years: Monday-Friday unless overridden, with a running count.
WITH span AS (
    SELECT make_date(year(min(d)), 1, 1) AS lo, make_date(year(max(d)), 12, 31) AS hi FROM calendar_overrides
), days AS (
    SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS d FROM span
), overrides AS (
    SELECT d, bool_or(is_working) AS is_working FROM calendar_overrides GROUP BY d
), calendar AS (
    SELECT days.d, coalesce(o.is_working, isodow(days.d) <= 5) AS is_working
    FROM days LEFT JOIN overrides o ON o.d = days.d
)
SELECT d, is_working, CAST(sum(CAST(is_working AS BIGINT)) OVER (ORDER BY d) AS BIGINT) AS cum_working
FROM calendar
