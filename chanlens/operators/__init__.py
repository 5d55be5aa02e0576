"""DataFrame -> DataFrame building blocks of the report and forecast jobs."""
