-- All pairs of distinct commands with token-set Jaccard similarity of at least 0.9.
WITH c AS (
    SELECT command, list_distinct(regexp_extract_all(lower(command), '[\p{L}\p{Nd}_]+')) AS tokens
    FROM (SELECT DISTINCT command FROM job_steps WHERE command IS NOT NULL)
), p AS (
    SELECT a.command AS command_a, b.command AS command_b,
        len(list_intersect(a.tokens, b.tokens)) AS inter,
        len(a.tokens) + len(b.tokens) - len(list_intersect(a.tokens, b.tokens)) AS uni
    FROM c a JOIN c b ON a.command < b.command
    WHERE len(a.tokens) > 0 AND len(b.tokens) > 0
)
SELECT command_a, command_b, inter / uni AS jaccard FROM p WHERE inter * 10 >= uni * 9
