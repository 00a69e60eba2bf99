"""DataFrame-to-DataFrame operators: reports, data sets, metrics, models, registry."""
