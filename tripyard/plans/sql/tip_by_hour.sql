-- Mean tip percentage by hour of day in 2024.
SELECT hour, avg_tip_pct FROM tips
