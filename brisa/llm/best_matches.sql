WITH counts AS (
    SELECT doc_id, term, count(*) AS tf, sum(count(*)) OVER (PARTITION BY doc_id) AS length
    FROM (SELECT doc_id, unnest(regexp_extract_all(lower(text), '[\pL\pN\pM]+')) AS term FROM documents)
    GROUP BY doc_id, term
), weights AS (
    SELECT term, ln(1 + ((SELECT count(*) FROM documents) - count(*) + 0.5) / (count(*) + 0.5)) AS idf
    FROM counts GROUP BY term
), impacts AS (
    SELECT doc_id, term, tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * length / mean_length)) AS impact
    FROM (SELECT *, sum(tf) OVER () / (SELECT count(*) FROM documents) AS mean_length FROM counts)
), scores AS (
    SELECT asked.doc_id AS query_id, impacts.doc_id, round(sum(idf * impact), 6) AS score
    FROM counts AS asked JOIN weights USING (term) JOIN impacts USING (term)
    WHERE asked.doc_id % 50 = 0 GROUP BY ALL
)
SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, doc_id) AS INTEGER) AS rank,
    doc_id, score
FROM scores QUALIFY rank <= 10
