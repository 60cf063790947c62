"""The crash and engine detectors, and the jobs that tune, audit and maintain their signals."""
