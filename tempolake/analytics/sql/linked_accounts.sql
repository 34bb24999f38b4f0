-- Each user's lowest reachable user, by following shared addresses to the end.
WITH RECURSIVE addresses AS (
    SELECT user_id, trim(email, ' ' || chr(9) || chr(10) || chr(13)) AS address
    FROM user_contact
    WHERE user_id IS NOT NULL
),
holders AS (
    SELECT DISTINCT user_id, lower(address) AS address
    FROM addresses
    WHERE regexp_full_match(address, '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}')
),
spokes AS (SELECT user_id, min(user_id) OVER (PARTITION BY address) AS hub FROM holders),
links AS (SELECT user_id AS a, hub AS b FROM spokes UNION SELECT hub, user_id FROM spokes),
-- Only a user without a lower neighbour can be the lowest of a group.
reach AS (
    SELECT DISTINCT user_id AS origin, user_id
    FROM addresses
    WHERE user_id NOT IN (SELECT a FROM links WHERE b < a)
    UNION
    SELECT origin, b FROM reach JOIN links ON a = user_id
),
grouped AS (SELECT user_id, min(origin) AS group_id FROM reach GROUP BY ALL)
SELECT user_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM grouped
