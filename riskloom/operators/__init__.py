"""DataFrame operators. They take DataFrames, not paths, and compose with any other Spark code."""
