-- The hour with the highest mean tip percentage; the latest hour wins a tie.
SELECT hour, avg_tip_pct FROM tips ORDER BY avg_tip_pct DESC, hour DESC LIMIT 1
