"""DataFrame -> DataFrame building blocks; column names are always arguments."""
