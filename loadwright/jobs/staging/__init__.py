"""Jobs that inspect and load files from the shared staging area."""
