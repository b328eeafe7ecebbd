"""Jobs that write: the partitioned trade store, loads and refreshes, the
landing of raw batches and the published marts."""
