WITH RECURSIVE edges AS (
    SELECT DISTINCT a.actor_id AS src, b.actor_id AS dst
    FROM movie_actor a JOIN movie_actor b ON a.movie_id = b.movie_id
),
nodes AS (SELECT actor_id FROM actors UNION SELECT actor_id FROM movie_actor),
reach(src, dst) AS (
    SELECT actor_id, actor_id FROM nodes
    UNION
    SELECT r.src, e.dst FROM reach r JOIN edges e ON e.src = r.dst
)
SELECT src AS actor_id, min(dst) AS group_id FROM reach GROUP BY src
