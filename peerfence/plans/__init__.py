"""End-to-end analysis pipelines composed from the operators."""
