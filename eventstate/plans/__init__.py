"""Jobs that read and write a store: setup, loads, refreshes, queue processing and maintenance."""
