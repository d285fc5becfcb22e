"""DataFrame-to-DataFrame operators: parsing, ranking, quality checks and summaries."""
