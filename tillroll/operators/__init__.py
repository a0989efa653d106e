"""DataFrame -> DataFrame operators over sales, shared by batch and streaming jobs."""
