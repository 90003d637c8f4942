-- uses: named_bars, build_conflict_daily
WITH samples AS (
    SELECT ticker, hormuz_flag, count(*) AS n, avg(log_return) AS mean,
           if(count(DISTINCT log_return) > 1, var_samp(log_return), 0) / count(*) AS noise
    FROM named_bars JOIN build_conflict_daily ON event_date = trade_date
    WHERE has_conflict AND log_return IS NOT NULL
    GROUP BY ALL
    HAVING count(*) >= 2
)
SELECT ticker, f.n AS flagged_days, o.n AS other_days, f.mean AS flagged_mean, o.mean AS other_mean,
       (f.mean - o.mean) / sqrt(nullif(f.noise + o.noise, 0)) AS t_statistic,
       nullif(f.noise + o.noise, 0) ** 2 / (f.noise ** 2 / (f.n - 1) + o.noise ** 2 / (o.n - 1)) AS degrees_of_freedom
FROM samples f JOIN samples o USING (ticker)
WHERE f.hormuz_flag AND NOT o.hormuz_flag
