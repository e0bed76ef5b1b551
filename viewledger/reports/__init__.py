"""Standard reports on the latest snapshot and the best-performing days."""
