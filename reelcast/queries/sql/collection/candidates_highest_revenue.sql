SELECT id, row_number() OVER (ORDER BY revenue DESC NULLS LAST, id)::INT AS rank, title, revenue
FROM ${eligible_listings}
WHERE vote_count >= 100
QUALIFY rank <= 380
