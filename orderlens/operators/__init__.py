"""DataFrame -> DataFrame building blocks of the order-book jobs."""
