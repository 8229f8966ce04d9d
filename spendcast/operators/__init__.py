"""DataFrame -> DataFrame building blocks for customer-value analytics."""
