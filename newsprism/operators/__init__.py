"""DataFrame transforms of the pipeline: text analysis, windows, roll-up and coverage analytics."""
