${default_options}, ${vocabulary_pairs}, ${outliers}
