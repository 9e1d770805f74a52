WITH RECURSIVE credits AS (
    SELECT DISTINCT movie_id, actor_id FROM movie_actor
),
start_actor AS (
    SELECT actor_id FROM movie_actor GROUP BY actor_id ORDER BY count(*) DESC, actor_id ASC LIMIT 1
),
edges AS (
    SELECT DISTINCT a.actor_id AS src, b.actor_id AS dst
    FROM credits a JOIN credits b ON a.movie_id = b.movie_id AND a.actor_id <> b.actor_id
),
bfs(actor_id, distance) USING KEY (actor_id) AS (
    SELECT actor_id, 0 FROM start_actor
    UNION
    SELECT e.dst, min(b.distance) + 1
    FROM bfs b JOIN edges e ON e.src = b.actor_id
    LEFT JOIN recurring.bfs seen ON seen.actor_id = e.dst
    WHERE seen.actor_id IS NULL
    GROUP BY e.dst
)
SELECT actor_id, CAST(distance AS INTEGER) AS distance FROM bfs
