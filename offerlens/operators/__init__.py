"""DataFrame -> DataFrame operators of the offer-conversion workload."""
