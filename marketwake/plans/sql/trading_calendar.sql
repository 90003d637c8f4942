WITH days AS (
    SELECT CAST(unnest(generate_series(DATE '2025-01-01', DATE '2031-01-01', INTERVAL 1 DAY)) AS DATE) AS day
), holidays AS (
    SELECT day, month(day) = 10 OR strftime(day, '%b %d') = 'Nov 11' AS federal_only,
           day + CASE dayname(day) WHEN 'Saturday' THEN -1 WHEN 'Sunday' THEN 1 ELSE 0 END AS observed
    FROM days
    WHERE strftime(day, '%b %d') IN ('Jan 01', 'Jun 19', 'Jul 04', 'Nov 11', 'Dec 25')
       OR concat((dayofmonth(day) + 6) // 7, strftime(day, ' %a %b'))
          IN ('3 Mon Jan', '3 Mon Feb', '1 Mon Sep', '2 Mon Oct', '4 Thu Nov')
       OR (strftime(day, '%a %b') = 'Mon May' AND month(day + 7) = 6)
), closed AS (
    SELECT observed AS day FROM holidays WHERE NOT federal_only AND year(observed) = year(holidays.day)
    UNION SELECT closure_date FROM market_closures WHERE closure_date IS NOT NULL
    -- Good Fridays.
    UNION SELECT CAST(unnest(['2025-04-18', '2026-04-03', '2027-03-26', '2028-04-14', '2029-03-30', '2030-04-19'])
                      AS DATE)
)
SELECT day AS full_date,
       day IN (SELECT unnest([day, observed]) FROM holidays) OR (isodow(day) < 6 AND day IN (FROM closed))
           AS is_us_holiday,
       isodow(day) < 6 AND day NOT IN (FROM closed) AS is_us_trading_day
FROM days
WHERE year(day) <= 2030
