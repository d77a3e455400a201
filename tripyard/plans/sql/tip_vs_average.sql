-- Hours whose mean tip percentage is at or above the mean over all hours.
SELECT hour, avg_tip_pct, avg(avg_tip_pct) OVER () AS mean_tip_pct,
       round(avg_tip_pct, 9) >= round(avg(avg_tip_pct) OVER (), 9) AS above_average
FROM tips
