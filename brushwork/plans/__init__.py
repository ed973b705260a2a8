"""Multi-step jobs that write tables: the nightly refresh and the batch loader."""
