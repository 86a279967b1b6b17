"""DuckDB SQL equivalents of the verse queries, used to cross-check results."""

from tablewright.plans.sql_fragments import with_row_number

WORDS = """
    SELECT verse_id, kind, position, coalesce(lemma, form) AS word
    FROM (SELECT verse_id, kind, unnest(forms) AS form, generate_subscripts(forms, 1) AS position
          FROM (SELECT *, regexp_extract_all(lower(text), '[а-яё]+') AS forms FROM verses))
    LEFT JOIN lexicon USING (form)
    WHERE is_stop IS NOT TRUE"""


def _weights(predicate: str = "true") -> str:
    return f"""
        SELECT *, raw / sqrt(sum(raw * raw) OVER (PARTITION BY verse_id)) AS weight
        FROM (SELECT verse_id, kind, word AS term, count(*) AS term_count,
                     count(*) OVER (PARTITION BY word) AS doc_count,
                     term_count * (1 + ln(
                         (SELECT 1 + count(*) FROM verses WHERE {predicate}) / (1 + doc_count))) AS raw
              FROM ({WORDS}) WHERE {predicate} AND length(word) >= 2 GROUP BY verse_id, kind, word)"""


VERSE_LEMMATIZATION = f"""
    SELECT verse_id, (verses.kind = 'poem')::INT AS label,
           coalesce(string_agg(word, ' ' ORDER BY position), '') AS processed_text,
           count(word)::INT AS n_words
    FROM verses LEFT JOIN ({WORDS}) USING (verse_id) GROUP BY verse_id, verses.kind"""

WORD_FREQUENCIES = with_row_number(
    f"SELECT word, count(*) AS occurrences FROM ({WORDS}) GROUP BY word",
    "occurrences DESC, word",
    15,
)

WORD_CLOUD_PHRASES = f"""
    WITH spoken AS MATERIALIZED (
             SELECT word, lead(word) OVER (PARTITION BY verse_id ORDER BY position) AS successor
             FROM ({WORDS})),
         counts AS (SELECT word, count(*) AS n, sum(count(*)) OVER () AS total
                    FROM spoken GROUP BY word),
         pairs AS (SELECT s.word, successor, count(*) AS k,
                          l.n::DOUBLE AS a, r.n::DOUBLE AS b, l.total::DOUBLE AS t
                   FROM spoken AS s JOIN counts AS l ON l.word = s.word
                   JOIN counts AS r ON r.word = successor GROUP BY ALL),
         cells AS (SELECT word, successor, k, unnest([k, a - k, b - k, t - a - b + k]) AS cell,
                          unnest([a * b, a * (t - b), (t - a) * b, (t - a) * (t - b)]) / t AS due
                   FROM pairs),
         phrases AS (SELECT word, successor, k,
                            2 * sum(IF(least(cell, due) > 0, cell * ln(cell / due), 0)) AS score
                     FROM cells GROUP BY ALL HAVING min(cell) >= 0 AND score > 30),
         taken AS (SELECT unnest([word, successor]) AS word, k FROM phrases)
    SELECT word || ' ' || successor AS term, k AS occurrences, score, k AS weight FROM phrases
    UNION ALL
    SELECT word, n, NULL, greatest(n - coalesce(sum(k), 0), 0)::BIGINT
    FROM counts LEFT JOIN taken USING (word) GROUP BY word, n"""

TFIDF_WEIGHTS = (
    f"SELECT verse_id, term, term_count, doc_count, weight FROM ({_weights()})"
)


def _top_terms(predicate: str, count_alias: str) -> str:
    totals_sql = f"""
        SELECT term, sum(weight) AS score, count(*) AS {count_alias},
               sum(term_count)::BIGINT AS occurrences
        FROM ({_weights(predicate)}) GROUP BY term"""
    return with_row_number(totals_sql, "round(score, 9) DESC, term", 20)


CORPUS_TOP_TERMS = _top_terms("true", "documents")

SONG_CORPUS_ANALYSIS = _top_terms("kind = 'song'", "songs")

SIMILAR_VERSES = f"""
    WITH weights AS MATERIALIZED ({_weights()})
    SELECT poem_id, (row_number() OVER (
               PARTITION BY poem_id ORDER BY round(similarity, 9) DESC, song_id))::INT AS place,
           song_id, similarity
    FROM (SELECT p.verse_id AS poem_id, s.verse_id AS song_id,
                 sum(p.weight * s.weight) AS similarity
          FROM weights AS p JOIN weights AS s USING (term)
          WHERE p.kind = 'poem' AND s.kind = 'song' GROUP BY 1, 2)
    QUALIFY place <= 5"""

SIMILAR_WORDS = with_row_number(
    """WITH usable AS MATERIALIZED (
           SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
           WHERE len([x FOR x IN v IF isfinite(x)]) = len(v) AND len([x FOR x IN v IF x <> 0]) > 0)
       SELECT p.vec_id AS probe_id, c.vec_id, list_cosine_similarity(p.v, c.v) AS similarity
       FROM (FROM usable ORDER BY vec_id LIMIT 1) AS p
       JOIN usable AS c ON c.vec_id <> p.vec_id AND len(c.v) = len(p.v)""",
    "round(similarity, 9) DESC, vec_id",
    5,
)
