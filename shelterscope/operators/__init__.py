"""DataFrame-to-DataFrame operators: arrivals, scenario metrics, features, ranks, evaluation."""
