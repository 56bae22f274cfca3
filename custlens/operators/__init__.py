"""DataFrame-to-DataFrame operators: profiling, RFM, capping, models, tiers."""
