"""Training-data jobs: cleaning, de-duplicating, mixing and packaging text corpora."""
