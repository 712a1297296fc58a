"""Read-only reports on landed records, the request log and source deliveries. Each takes and returns DataFrames."""
