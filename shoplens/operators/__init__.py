"""DataFrame -> DataFrame building blocks of the shop metrics."""
