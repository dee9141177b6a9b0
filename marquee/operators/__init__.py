"""DataFrame-to-DataFrame operators of the movie ETL and analytics."""
