"""DataFrame -> DataFrame operators for the retail and game workloads."""
