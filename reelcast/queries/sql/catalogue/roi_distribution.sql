SELECT band, count(roi) AS film_count
FROM (VALUES ('flop', -1e30, 0), ('break_even', 0, 100), ('profitable', 100, 1e30)) AS bands (band, low, high)
LEFT JOIN (SELECT 100 * (revenue - budget) / budget AS roi FROM films WHERE budget > 0 AND revenue > 0)
    ON roi >= low AND roi < high
GROUP BY band
