"""Statistical modelling jobs: ratings, forecasts, clustering and entity resolution."""
