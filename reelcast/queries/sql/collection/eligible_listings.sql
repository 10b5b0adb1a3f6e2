SELECT DISTINCT * FROM film_listings WHERE original_language = 'en' AND adult IS NOT TRUE
