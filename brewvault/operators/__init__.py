"""DataFrame operators: ``DataFrame -> DataFrame`` steps of the two routes."""
