-- Slug, label and trip count of every payment code seen.
SELECT payment_type,
       CASE payment_type WHEN 1 THEN 'credit_card' WHEN 2 THEN 'cash' WHEN 3 THEN 'no_charge'
            WHEN 4 THEN 'dispute' WHEN 5 THEN 'unknown' WHEN 6 THEN 'voided'
            ELSE CAST(payment_type AS VARCHAR) END AS payment_slug,
       CASE payment_type WHEN 1 THEN 'Credit Card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No Charge'
            WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided'
            ELSE CAST(payment_type AS VARCHAR) END AS payment_label,
       count(*) AS trip_count
FROM trips GROUP BY 1
