SELECT measure, count(x) AS moves,
    avg(x) FILTER (is_error) AS mean_on_errors,
    avg(x) FILTER (NOT is_error) AS mean_on_others,
    nullif(corr(x, is_error::INT), 'NaN'::DOUBLE) AS correlation
FROM unnest(['total_chance', 'sharp_logit', 'sharp_harmonic', 'sharp_entropy', 'sharp_gaussian']) AS measures(measure)
LEFT JOIN (
    SELECT is_error, measure, x
    FROM sharpness UNPIVOT (x FOR measure IN (total_chance, sharp_logit, sharp_harmonic, sharp_entropy, sharp_gaussian))
    WHERE isfinite(x)
) USING (measure)
GROUP BY measure
