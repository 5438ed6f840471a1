"""DataFrame -> DataFrame building blocks of the sync jobs."""
