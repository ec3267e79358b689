WITH ${stored_evidence}, ${hashing}
SELECT subject, table_no, minhash FROM eligible JOIN sketches USING (profile_id)
