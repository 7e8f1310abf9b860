"""Band reports, findings and statistics on how pollution varies with the weather."""
