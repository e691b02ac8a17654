"""Statistical models for the sales feed, fitted and applied as Spark jobs."""
