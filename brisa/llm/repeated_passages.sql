WITH texts AS (
    SELECT DISTINCT doc_id, encode(coalesce(text, '')) AS bytes FROM documents
), windows AS (
    SELECT doc_id, start, bytes[start + 1:start + 100] AS content
    FROM (SELECT doc_id, bytes, unnest(range(octet_length(bytes) - 99)) AS start FROM texts)
), repeats AS (
    SELECT doc_id, start FROM windows QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, start) > 1
), gaps AS (
    SELECT doc_id, start, is_end, lag(start + 100) OVER (PARTITION BY doc_id ORDER BY start) AS kept_from
    FROM (SELECT *, false AS is_end FROM repeats UNION ALL SELECT doc_id, octet_length(bytes), true FROM texts)
    QUALIFY is_end OR kept_from IS NULL OR kept_from < start
), remains AS (
    SELECT doc_id, count(*) - 1 AS n_spans,
        unhex(string_agg(hex(bytes[coalesce(kept_from, 0) + 1:start]), '' ORDER BY start)) AS kept
    FROM gaps JOIN texts USING (doc_id) GROUP BY doc_id
)
SELECT doc_id, strlen(coalesce(text, '')) AS n_bytes, n_bytes - octet_length(kept) AS n_removed, n_spans,
    sha256(kept) AS kept_sha256
FROM documents JOIN remains USING (doc_id)
