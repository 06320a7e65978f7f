"""Jobs that read from and write to storage: batch pipeline stages and incremental loads."""
