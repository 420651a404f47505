"""Mix data sources to target weights by sampling fixed-length blocks of words."""
