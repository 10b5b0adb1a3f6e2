SELECT
    id,
    length(title)::INT AS title_length,
    len(regexp_extract_all(title, '[^\pZ\t-\r\x85]+'))::INT AS title_word_count,
    if(list_has_any(
        regexp_extract_all(lower(title), '[\pL\pN_]+'),
        ['2', '3', '4', '5', 'ii', 'iii', 'iv', 'v',
         'part', 'chapter', 'episode', 'returns', 'reloaded', 'rises', 'awakens']
    ), 1, 0) AS title_suggests_sequel
FROM films
