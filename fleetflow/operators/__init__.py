"""DataFrame -> DataFrame steps of the trip pipeline."""
