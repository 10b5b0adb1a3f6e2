"""Film revenue analytics on Spark: collect films, derive features, train models, score planned films."""

__version__ = "0.1.0"
