"""DataFrame operators of the campaign workload."""
