"""Live views of the fleet, maintained by streaming queries."""
