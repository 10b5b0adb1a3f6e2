SELECT
    genre,
    year(release_date)::INT AS release_year,
    count(*) AS film_count,
    sum(budget)::BIGINT AS total_budget,
    sum(revenue)::BIGINT AS total_revenue,
    count(*) FILTER (revenue < budget) AS flops,
    median((revenue - budget) / budget) AS median_roi
FROM ${usable_films} JOIN ${genre_names} ON contains(lower(genres), lower(genre))
GROUP BY ALL
