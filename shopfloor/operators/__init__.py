"""DataFrame operators: state history, production, quality, sensors, maintenance, faults, models."""
