"""Tree ensembles fitted from histograms that Spark aggregates across training data partitions."""
