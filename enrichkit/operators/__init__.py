"""DataFrame-to-DataFrame building blocks of the enrichment jobs."""
