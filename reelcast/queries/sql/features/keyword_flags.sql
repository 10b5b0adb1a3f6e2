SELECT
    id,
    if(regexp_matches(keywords, 'superhero|super hero|marvel|dc comics|comic book', 'i'), 1, 0)
        AS keyword_superhero,
    if(regexp_matches(keywords, 'sequel|based on novel|based on comic', 'i'), 1, 0) AS keyword_sequel_keyword,
    if(regexp_matches(keywords, 'animation|family|children|pixar|animated', 'i'), 1, 0)
        AS keyword_family_friendly,
    if(regexp_matches(keywords, 'explosion|car chase|fight|battle|war', 'i'), 1, 0) AS keyword_action_heavy,
    if(regexp_matches(keywords, 'love|romance|relationship|wedding', 'i'), 1, 0) AS keyword_romance,
    if(regexp_matches(keywords, 'alien|space|robot|future|dystopia|time travel', 'i'), 1, 0) AS keyword_scifi,
    if(regexp_matches(keywords, 'horror|ghost|haunted|monster|zombie|vampire', 'i'), 1, 0)
        AS keyword_horror_keyword
FROM films
