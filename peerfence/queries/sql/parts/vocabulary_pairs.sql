${vocabulary},
items AS (SELECT profile_id, token_index AS item FROM profile_tokens JOIN vocabulary USING (token)),
${minhash_pairs}
