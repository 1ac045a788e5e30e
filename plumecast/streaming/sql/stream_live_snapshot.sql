FROM ${live_snapshot}
