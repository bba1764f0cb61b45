"""DataFrame → DataFrame operators: keyed changes, row history, ranking and graph algorithms."""
