-- profile_tokens -> slots: MurmurHash3 x86_32 with seed 42, modulo 2^20
token_words AS (
  SELECT token, [list_sum([('0x0' || substr(hex(encode(token)), 8 * w + 2 * b + 1, 2))::BIGINT << (8 * b)
                           FOR b IN range(4)]) * 3432918353 % 4294967296
                 FOR w IN range(strlen(token) // 4 + 1)] AS words
  FROM (SELECT DISTINCT token FROM profile_tokens)),
mixed_words AS (
  SELECT token, [((k << 15) | (k >> 17)) * 461845907 % 4294967296 FOR k IN words] AS mixed
  FROM token_words),
slots AS (
  SELECT token,
         list_reduce(list_prepend(42::HUGEINT, array_pop_back(mixed)), lambda h, k:
           (((xor(h, k) << 13) | (xor(h, k) >> 19)) * 5 + 3864292196) % 4294967296) AS body,
         xor(xor(body, mixed[-1]), strlen(token)) AS h1,
         xor(h1, h1 >> 16) * 2246822507 % 4294967296 AS h2,
         xor(h2, h2 >> 13) * 3266489909 % 4294967296 AS h3,
         (xor(h3, h3 >> 16) % 1048576)::INTEGER AS slot
  FROM mixed_words)
