WITH RECURSIVE outlets AS (
    SELECT retailer_id, name,
           translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ ', 'abcdefghijklmnopqrstuvwxyz') AS plain
    FROM retailer_dim
), shortened AS (
    SELECT plain, place, left(plain, place - 1) || substr(plain, place + 1) AS rest
    FROM (SELECT DISTINCT plain, unnest(generate_series(1, length(plain))) AS place FROM outlets)
), one_way AS (
    SELECT a.plain AS here, b.plain AS there FROM shortened AS a JOIN shortened AS b USING (place, rest)
    UNION
    SELECT plain, rest FROM shortened WHERE rest <> '' AND rest IN (SELECT plain FROM outlets)
), reached (plain, other) AS (
    SELECT plain, plain FROM outlets
    UNION
    SELECT plain, there FROM reached JOIN (FROM one_way UNION SELECT there, here FROM one_way) ON other = here
), labelled AS (
    SELECT retailer_id, name, (label, if(plain = '', retailer_id, NULL)) AS component,
           count(*) OVER (PARTITION BY name) AS namesakes
    FROM outlets JOIN (SELECT plain, min(other) AS label FROM reached GROUP BY ALL) USING (plain)
)
SELECT retailer_id, min(retailer_id) OVER members AS group_id, count(*) OVER members AS group_size,
       first(name) OVER (members ORDER BY namesakes DESC, name) AS group_name
FROM labelled
WINDOW members AS (PARTITION BY component)
