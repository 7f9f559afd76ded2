"""DataFrame-to-DataFrame building blocks: vectorizers, similarity joins, ranking, clustering."""
