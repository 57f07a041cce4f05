"""DataFrame -> DataFrame transformations of the recommender jobs."""
