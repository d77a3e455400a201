-- Ten-dollar fare bins with 100 and up merged.
SELECT bin, count, CASE WHEN bin = 100 THEN '$100+' ELSE '$' || CAST(bin AS VARCHAR) END AS label FROM fare_bins
