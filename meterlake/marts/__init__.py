"""Gold marts: functions that aggregate clean trips into small tables."""
