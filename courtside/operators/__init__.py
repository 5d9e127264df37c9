"""DataFrame -> DataFrame operators of the season analytics pipeline."""
