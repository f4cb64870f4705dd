"""Generic DataFrame operators for panel data (entities over time), with no air quality or mortality logic."""
