WITH ${detection}
SELECT profile_id, n_subjects, len(neighbours) AS n_profiles, n_neighbours
FROM neighbourhoods JOIN distinct_profiles USING (profile_id)
