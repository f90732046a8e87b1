"""Impact analysis jobs that identify the assets affected by a code change."""
