WITH listed AS (
    SELECT id, 1 AS strategy, 0 AS release_year, rank FROM ${candidates_most_popular}
    UNION ALL SELECT id, 2, release_year, rank FROM ${candidates_most_voted_per_year}
    UNION ALL SELECT id, 3, 0, rank FROM ${candidates_lowest_revenue}
    UNION ALL SELECT id, 4, 0, rank FROM ${candidates_highest_revenue}
), first_occurrences AS (
    SELECT * FROM listed QUALIFY row_number() OVER (PARTITION BY id ORDER BY strategy) = 1
)
SELECT id, strategy, row_number() OVER (ORDER BY strategy, release_year, rank)::INT AS fetch_order
FROM first_occurrences
