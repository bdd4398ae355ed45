"""DataFrame-in, DataFrame-out operators: joins, ranks, splits and rating profiles."""
