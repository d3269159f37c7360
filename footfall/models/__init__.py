"""Models: the spend forest and the segment k-means, and their evaluation."""
