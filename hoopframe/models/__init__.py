"""Models that are fitted on the cluster and then applied to every row."""
