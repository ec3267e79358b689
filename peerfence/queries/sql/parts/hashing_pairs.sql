${slots},
items AS (SELECT DISTINCT profile_id, slot AS item FROM profile_tokens JOIN slots USING (token)),
${minhash_pairs}
