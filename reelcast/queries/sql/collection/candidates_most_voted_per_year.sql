SELECT
    id,
    year(release_date)::INT AS release_year,
    row_number() OVER (PARTITION BY year(release_date) ORDER BY vote_count DESC, id)::INT AS rank,
    title,
    vote_count
FROM ${eligible_listings}
WHERE vote_count >= 30 AND year(release_date) BETWEEN 2010 AND 2024
QUALIFY rank <= 140
