SELECT id, row_number() OVER (ORDER BY revenue NULLS LAST, id)::INT AS rank, title, revenue
FROM ${eligible_listings}
WHERE vote_count >= 100 AND release_date >= DATE '2005-01-01' AND runtime >= 70
QUALIFY rank <= 280
