options AS (SELECT 0.6::DOUBLE AS min_similarity, 0.45::DOUBLE AS max_distance, 10 AS size_limit)
