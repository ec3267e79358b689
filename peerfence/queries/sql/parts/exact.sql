${default_options}, ${exact_pairs}, ${outliers}
