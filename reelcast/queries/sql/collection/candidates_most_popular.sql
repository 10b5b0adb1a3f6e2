SELECT id, row_number() OVER (ORDER BY popularity DESC NULLS LAST, id)::INT AS rank, title, popularity
FROM ${eligible_listings}
WHERE vote_count >= 50 AND video IS NOT TRUE
QUALIFY rank <= 400
