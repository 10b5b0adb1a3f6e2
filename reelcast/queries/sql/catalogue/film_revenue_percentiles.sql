SELECT
    id,
    revenue,
    rank() OVER (ORDER BY revenue) - 1 AS films_below,
    100 * films_below / count(*) OVER () AS percentile,
    100 - percentile AS top_percent
FROM films
