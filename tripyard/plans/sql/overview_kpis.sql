-- Headline of the trailing 30 days of data: range, KPIs and cash and card shares.
WITH rng AS (
  SELECT greatest(CAST(min(hour_utc) AS DATE), CAST(max(hour_utc) AS DATE) - 29) AS date_from,
         CAST(max(hour_utc) AS DATE) AS date_to
  FROM hourly
), h AS (
  SELECT hourly.* FROM hourly, rng WHERE CAST(hour_utc AS DATE) BETWEEN rng.date_from AND rng.date_to
), d AS (
  SELECT daily.* FROM daily, rng WHERE trip_date BETWEEN rng.date_from AND rng.date_to
), kpi AS (
  SELECT CAST(coalesce(sum(trip_count), 0) AS BIGINT) AS total_trips,
         coalesce(CAST(sum(CAST(round(total_revenue * 100) AS HUGEINT)) AS DOUBLE) / 100, 0.0) AS total_revenue,
         coalesce(CAST(sum(CAST(round(avg_fare * 100) AS HUGEINT)) AS DOUBLE) / 100 / count(avg_fare), 0.0) AS avg_fare,
         coalesce(CAST(sum(CAST(round(avg_tip_percentage * 100) AS HUGEINT)) AS DOUBLE) / 100 / count(avg_tip_percentage), 0.0) AS avg_tip_pct,
         coalesce(CAST(sum(CAST(round(avg_distance * 100) AS HUGEINT)) AS DOUBLE) / 100 / count(avg_distance), 0.0) AS avg_distance
  FROM h
), pay AS (
  SELECT coalesce((2 * sum(CAST(total_trips AS HUGEINT) * CAST(round(cash_payment_pct * 100) AS HUGEINT)) + 10000) // 20000, 0) AS cash_n,
         coalesce((2 * sum(CAST(total_trips AS HUGEINT) * CAST(round(credit_payment_pct * 100) AS HUGEINT)) + 10000) // 20000, 0) AS card_n
  FROM d
)
SELECT rng.date_from, rng.date_to, kpi.*,
       CAST(pay.cash_n AS DOUBLE) / greatest(pay.cash_n + pay.card_n, 1) * 100 AS cash_pct,
       CAST(pay.card_n AS DOUBLE) / greatest(pay.cash_n + pay.card_n, 1) * 100 AS credit_pct
FROM rng, kpi, pay
