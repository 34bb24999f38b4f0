"""Models built from play events. Each is trained before a cutoff and evaluated on later data."""
