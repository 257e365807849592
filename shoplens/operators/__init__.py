"""DataFrame -> DataFrame operators of the customer pipeline."""
