"""DataFrame building blocks the jobs are assembled from: unify and conform
trips, zone lookups, distributed percentiles, top-k, trip signatures,
quality rules and duplicate handling."""
