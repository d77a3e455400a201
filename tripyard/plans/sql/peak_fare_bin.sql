-- The capped fare bin with most trips; the highest bin wins a tie.
SELECT bin, count, CASE WHEN bin = 100 THEN '$100+' ELSE '$' || CAST(bin AS VARCHAR) END AS label
FROM fare_bins ORDER BY count DESC, bin DESC LIMIT 1
