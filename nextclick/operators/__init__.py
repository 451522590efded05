"""DataFrame transformations shared by batch jobs, models and streaming jobs."""
