"""Reports on files, bus traffic, signals and the fleet."""
