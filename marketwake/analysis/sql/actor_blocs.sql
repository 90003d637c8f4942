-- uses: actor_mentions
WITH RECURSIVE links AS (
    SELECT DISTINCT a.actor, b.actor AS partner FROM actor_mentions a JOIN actor_mentions b USING (event_id)
), reached (origin, actor) AS (
    SELECT actor, actor FROM links GROUP BY actor HAVING actor = min(partner)
    UNION
    SELECT origin, partner FROM reached JOIN links USING (actor) WHERE partner > origin
)
SELECT actor, bloc, count(*) OVER (PARTITION BY bloc) AS bloc_size, partners
FROM (SELECT actor, min(origin) AS bloc FROM reached GROUP BY actor)
JOIN (SELECT actor, count(*) - 1 AS partners FROM links GROUP BY actor) USING (actor)
