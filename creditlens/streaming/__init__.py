"""Message topics: export, decoding, restartable counters and per-record running totals."""
