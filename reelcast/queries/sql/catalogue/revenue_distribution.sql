SELECT band, count(id) AS film_count
FROM (
    VALUES ('under_10m', 0, 1e7), ('10m_50m', 1e7, 5e7), ('50m_100m', 5e7, 1e8), ('100m_500m', 1e8, 5e8),
        ('500m_plus', 5e8, 1e30)
) AS bands (band, low, high)
LEFT JOIN films ON budget > 0 AND revenue > 0 AND revenue >= low AND revenue < high
GROUP BY band
