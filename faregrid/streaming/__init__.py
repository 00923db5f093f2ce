"""Structured Streaming versions of the loads and monitors: trip files are
processed as they land, with progress kept in a checkpoint folder so a
restart resumes where it stopped."""
