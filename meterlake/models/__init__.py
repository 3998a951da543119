"""Models built from trip data: tariffs, durations, demand, zone networks and anomalies."""
