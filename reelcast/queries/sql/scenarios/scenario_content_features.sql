SELECT
    scenario_id,
    greatest(len(genres), 1)::INT AS num_genres,
    coalesce(len(studios), 0)::INT AS num_production_companies,
    if(regexp_matches(
        backers, 'Warner Bros|Universal|Disney|Paramount|Sony|Marvel|Pixar|Lucasfilm|20th Century'
    ), 1, 0) AS has_major_studio,
    has_major_studio AS has_homepage,
    if(regexp_matches(backers, 'Disney|Pixar|Marvel|Lucasfilm'), 1, 0) AS is_disney,
    if(contains(backers, 'Warner'), 1, 0) AS is_warner,
    if(contains(backers, 'Universal'), 1, 0) AS is_universal,
    length(title)::INT AS title_length,
    len(regexp_extract_all(title, '[^\pZ\t-\r\x85]+'))::INT AS title_word_count,
    if(regexp_matches(title, '2|3|II|Returns|Part|Chapter'), 1, 0) AS title_suggests_sequel,
    if(list_contains(genres, 'Action'), 1, 0) AS genre_action,
    if(list_contains(genres, 'Adventure'), 1, 0) AS genre_adventure,
    if(list_contains(genres, 'Animation'), 1, 0) AS genre_animation,
    if(list_contains(genres, 'Comedy'), 1, 0) AS genre_comedy,
    if(list_contains(genres, 'Crime'), 1, 0) AS genre_crime,
    if(list_contains(genres, 'Documentary'), 1, 0) AS genre_documentary,
    if(list_contains(genres, 'Drama'), 1, 0) AS genre_drama,
    if(list_contains(genres, 'Family'), 1, 0) AS genre_family,
    if(list_contains(genres, 'Fantasy'), 1, 0) AS genre_fantasy,
    if(list_contains(genres, 'History'), 1, 0) AS genre_history,
    if(list_contains(genres, 'Horror'), 1, 0) AS genre_horror,
    if(list_contains(genres, 'Music'), 1, 0) AS genre_music,
    if(list_contains(genres, 'Mystery'), 1, 0) AS genre_mystery,
    if(list_contains(genres, 'Romance'), 1, 0) AS genre_romance,
    if(list_contains(genres, 'Science Fiction'), 1, 0) AS genre_science_fiction,
    if(list_contains(genres, 'Thriller'), 1, 0) AS genre_thriller,
    if(list_contains(genres, 'War'), 1, 0) AS genre_war,
    if(list_contains(genres, 'Western'), 1, 0) AS genre_western,
    if(is_franchise <> 0, genre_action, 0) AS keyword_superhero,
    if(is_franchise <> 0, 1, 0) AS keyword_sequel_keyword,
    greatest(genre_family, genre_animation) AS keyword_family_friendly,
    genre_action AS keyword_action_heavy,
    genre_romance AS keyword_romance,
    genre_science_fiction AS keyword_scifi,
    genre_horror AS keyword_horror_keyword
FROM (SELECT *, array_to_string(studios, '|') AS backers FROM ${distinct_scenarios})
