"""Load plans that move data from the sources through bronze and silver into the star schema."""
