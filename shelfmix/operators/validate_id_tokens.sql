-- Every store-id token of the request log: valid when ASCII digits fitting a bigint.
WITH t AS (SELECT request_id, unnest(tokens) AS token, unnest(range(len(tokens))) AS pos FROM store_requests)
SELECT request_id, CAST(pos AS INTEGER) AS pos, token,
       coalesce(regexp_full_match(token, '[0-9]+') AND TRY_CAST(token AS BIGINT) IS NOT NULL, false) AS is_valid,
       CASE WHEN coalesce(regexp_full_match(token, '[0-9]+') AND TRY_CAST(token AS BIGINT) IS NOT NULL, false)
            THEN TRY_CAST(token AS BIGINT) END AS store_id
FROM t
