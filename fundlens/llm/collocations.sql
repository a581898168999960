WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents
), split AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM pieces
), phrases AS (
    SELECT lang, size, unnest([array_to_string(words[i : i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS phrase
    FROM split, range(1, 4) AS sizes(size)
), counts AS (
    SELECT lang, phrase, any_value(size) AS size, count(*)::HUGEINT AS f FROM phrases GROUP BY lang, phrase
), candidates AS (
    SELECT lang, phrase, size, f AS a FROM counts WHERE size > 1 AND f >= 10
), cuts AS (
    SELECT lang, phrase, size, a, k, string_split(phrase, ' ') AS words FROM candidates, range(1, 3) AS places(k) WHERE k < size
), scored AS (
    SELECT c.lang, c.phrase, c.a, c.k, l.f AS l, r.f AS r, 1000000 * c.a * c.a // (l.f * r.f) AS score
    FROM cuts c
    JOIN counts l ON l.lang = c.lang AND l.phrase = array_to_string(c.words[1 : c.k], ' ')
    JOIN counts r ON r.lang = c.lang AND r.phrase = array_to_string(c.words[c.k + 1 : c.size], ' ')
), weakest AS (
    SELECT * FROM scored QUALIFY row_number() OVER (PARTITION BY lang, phrase ORDER BY score, k) = 1
), kept AS (
    SELECT * FROM weakest w WHERE NOT EXISTS (
        SELECT 1 FROM candidates long WHERE long.lang = w.lang AND long.size = 3 AND 100 * long.a >= 50 * w.a
        AND w.phrase IN (array_to_string(string_split(long.phrase, ' ')[1:2], ' '),
                         array_to_string(string_split(long.phrase, ' ')[2:3], ' ')))
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank FROM kept
)
SELECT lang, rank, phrase, a::BIGINT AS a, l::BIGINT AS l, r::BIGINT AS r,
       (SELECT sum(f)::BIGINT FROM counts WHERE size = 1 AND counts.lang = ranked.lang) AS n, score::BIGINT AS score
FROM ranked WHERE rank <= 2000
