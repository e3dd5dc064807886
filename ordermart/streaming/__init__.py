"""Staged lines and the fact kept current from raw deliveries read as a stream."""
