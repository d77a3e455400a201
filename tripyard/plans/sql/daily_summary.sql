-- The daily revenue and payment-mix mart.
SELECT * FROM daily
