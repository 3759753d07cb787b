"""DataFrame-to-DataFrame operators: events, summaries, search, warehouse, history, checks."""
