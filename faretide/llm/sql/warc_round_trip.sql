-- What an archive of the pages holds for each: its payload's size and digest, and the page that it revisits.
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest FROM pages
),
responses AS (
    SELECT *, if(payload_bytes >= 1000, max(page_id) OVER (PARTITION BY payload_digest), page_id) AS response_id
    FROM payloads
)
SELECT
    page_id,
    payload_bytes,
    payload_digest,
    if(response_id = page_id, 'response', 'revisit') AS record_type,
    nullif(response_id, page_id) AS refers_to
FROM responses
