pairs AS (FROM token_overlaps WHERE similarity > (SELECT min_similarity FROM options))
