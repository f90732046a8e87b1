"""Customer jobs: current records, version history, identity resolution and activity."""
