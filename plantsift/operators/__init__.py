"""DataFrame -> DataFrame operators of the assessment workflow."""
