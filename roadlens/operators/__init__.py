"""DataFrame-to-DataFrame transforms: the building blocks the jobs are made of."""
