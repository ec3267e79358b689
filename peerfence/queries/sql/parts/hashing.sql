${default_options}, ${hashing_pairs}, ${outliers}
