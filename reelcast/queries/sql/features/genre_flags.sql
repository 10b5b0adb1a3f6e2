SELECT
    id,
    if(genres ILIKE '%Action%', 1, 0) AS genre_action,
    if(genres ILIKE '%Adventure%', 1, 0) AS genre_adventure,
    if(genres ILIKE '%Animation%', 1, 0) AS genre_animation,
    if(genres ILIKE '%Comedy%', 1, 0) AS genre_comedy,
    if(genres ILIKE '%Crime%', 1, 0) AS genre_crime,
    if(genres ILIKE '%Documentary%', 1, 0) AS genre_documentary,
    if(genres ILIKE '%Drama%', 1, 0) AS genre_drama,
    if(genres ILIKE '%Family%', 1, 0) AS genre_family,
    if(genres ILIKE '%Fantasy%', 1, 0) AS genre_fantasy,
    if(genres ILIKE '%History%', 1, 0) AS genre_history,
    if(genres ILIKE '%Horror%', 1, 0) AS genre_horror,
    if(genres ILIKE '%Music%', 1, 0) AS genre_music,
    if(genres ILIKE '%Mystery%', 1, 0) AS genre_mystery,
    if(genres ILIKE '%Romance%', 1, 0) AS genre_romance,
    if(genres ILIKE '%Science Fiction%', 1, 0) AS genre_science_fiction,
    if(genres ILIKE '%Thriller%', 1, 0) AS genre_thriller,
    if(genres ILIKE '%War%', 1, 0) AS genre_war,
    if(genres ILIKE '%Western%', 1, 0) AS genre_western
FROM films
