WITH credits AS (
    SELECT DISTINCT movie_id, actor_id FROM movie_actor
), casts AS (
    SELECT movie_id, count(*) AS size FROM credits GROUP BY ALL
), pairs AS (
    SELECT a.movie_id, b.movie_id AS similar_movie_id, count(*)::INT AS shared_actors
    FROM credits a JOIN credits b USING (actor_id)
    WHERE a.movie_id <> b.movie_id
    GROUP BY ALL
), scored AS (
    SELECT p.*, shared_actors::DOUBLE / (a.size + b.size - shared_actors) AS similarity
    FROM pairs p JOIN casts a ON a.movie_id = p.movie_id JOIN casts b ON b.movie_id = p.similar_movie_id
)
SELECT movie_id, row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, similar_movie_id)::INT AS position,
       similar_movie_id, shared_actors, similarity
FROM scored
QUALIFY position <= 5
