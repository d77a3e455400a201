-- Daily trips, revenue, fare and payment shares in 2024.
SELECT trip_date, total_trips, total_revenue, avg_fare, cash_payment_pct AS cash_pct, credit_payment_pct AS credit_pct
FROM daily_2024 ORDER BY trip_date
