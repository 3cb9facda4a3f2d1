"""Domain rule tables of the machine model: states, edges, reason texts,
dwell profiles, healthy sensor envelopes and fault effects.

Each table is plain Python data so a user can pass a replacement; the
operators turn them into literal maps or tiny broadcast DataFrames.
"""

from __future__ import annotations

# The eight machine states, in model order.
STATES = [
    "idle",
    "warmup",
    "running",
    "setup",
    "planned_downtime",
    "unplanned_downtime",
    "maintenance",
    "cooldown",
]

# Old wire spelling of "maintenance"; accepted on read, written on encode.
WIRE_MAINTENANCE = "maintance"

# Event types of machine_events.
EVENT_TYPES = ["status_change", "cycle_complete", "alert"]

# Inspection results and defect types.
RESULTS = ["ok", "nok"]
DEFECT_TYPES = ["dimensional", "surface", "material", "assembly"]

# The five fault types.
FAULT_TYPES = ["temperature_spike", "vibration_anomaly", "pressure_drop", "speed_fluctuation", "power_surge"]

# Legal state graph: source -> legal targets. The edge taken when the dwell
# time expires (the automatic edge) is the first target of states that have one.
LEGAL_EDGES = {
    "idle": ["warmup", "maintenance"],
    "warmup": ["running", "unplanned_downtime"],
    "running": ["setup", "planned_downtime", "unplanned_downtime", "maintenance", "cooldown"],
    "setup": ["running", "unplanned_downtime"],
    "planned_downtime": ["warmup"],
    "unplanned_downtime": ["maintenance", "warmup"],
    "maintenance": ["warmup"],
    "cooldown": ["idle"],
}

# Automatic (dwell-expiry) edges.
AUTOMATIC_EDGES = [
    ("idle", "warmup"),
    ("warmup", "running"),
    ("setup", "running"),
    ("planned_downtime", "warmup"),
    ("maintenance", "warmup"),
    ("cooldown", "idle"),
]

# Standard reason text of each transition (previous_status, status).
TRANSITION_REASONS = {
    ("idle", "warmup"): "Starting production shift",
    ("warmup", "running"): "Machine ready for production",
    ("running", "setup"): "Tool change required",
    ("running", "planned_downtime"): "Scheduled break",
    ("running", "unplanned_downtime"): "Unexpected failure",
    ("running", "maintenance"): "Preventive maintenance",
    ("running", "cooldown"): "End of shift",
    ("setup", "running"): "Setup completed",
    ("planned_downtime", "warmup"): "Resuming production",
    ("unplanned_downtime", "maintenance"): "Repair needed",
    ("unplanned_downtime", "warmup"): "Issue resolved",
    ("maintenance", "warmup"): "Maintenance completed",
    ("cooldown", "idle"): "Machine stopped",
}

# Default dwell-time profile in seconds (min, max) per state, at the producer's 5-second tick.
DWELL_PROFILE = {
    "idle": (5, 15),
    "warmup": (10, 20),
    "running": (30, 120),
    "setup": (15, 30),
    "planned_downtime": (20, 40),
    "unplanned_downtime": (25, 60),
    "maintenance": (40, 80),
    "cooldown": (10, 20),
}

# Longer dwell-time profile in seconds (minutes to hours), for plants whose runs last real shift times.
DWELL_PROFILE_LONG = {
    "idle": (0, 0),
    "warmup": (180, 420),
    "running": (1800, 14400),
    "setup": (300, 900),
    "planned_downtime": (1800, 3600),
    "unplanned_downtime": (600, 7200),
    "maintenance": (7200, 18000),
    "cooldown": (120, 300),
}

# Producer tick in seconds.
TICK_S = 5

# States that do not count as planned production time.
UNPLANNED_TIME_STATES = ["planned_downtime", "maintenance"]

# States whose runs are stops for downtime analysis.
STOP_STATES = ["setup", "planned_downtime", "unplanned_downtime", "maintenance"]

# Default limits of a machine whose catalogue entry lacks them.
DEFAULT_LIMITS = {
    "max_temperature": 85.0,
    "optimal_temperature": 65.0,
    "max_vibration": 5.0,
    "optimal_vibration": 1.5,
    "max_pressure": 8.0,
    "optimal_pressure": 6.5,
    "failure_injection_rate": 0.05,
}

# Wear model: wear = min(1, running hours / WEAR_HOURS); maintenance due at MAINTENANCE_WEAR.
WEAR_HOURS = 168.0
MAINTENANCE_WEAR = 0.95

# Alert thresholds as fractions of the machine's maximum.
WARNING_TEMPERATURE = 0.85
WARNING_VIBRATION = 0.80
WARNING_QUALITY = 0.90

# Maximum power (kW) of a healthy reading per state; a reading above it is a power surge.
POWER_MAX = {
    "idle": 2.0,
    "warmup": 15.0,
    "running": 20.0,
    "setup": 8.0,
    "planned_downtime": 1.0,
    "unplanned_downtime": 1.0,
    "maintenance": 0.5,
    "cooldown": 5.0,
}

# Healthy RPM range per state as fractions of rated speed r, floored to integers.
RPM_RANGE = {
    "idle": (0.0, 0.0),
    "warmup": (0.0, 0.5),
    "running": (0.9, 0.98),
    "setup": (0.0, 0.3),
    "planned_downtime": (0.0, 0.0),
    "unplanned_downtime": (0.0, 0.0),
    "maintenance": (0.0, 0.0),
    "cooldown": (0.0, 0.3),
}

# Healthy sensor envelope per state: (low, high) for temperature, vibration,
# pressure and power. Running temperature and vibration depend on wear and
# are written as expressions in the operator.
ENVELOPE = {
    "idle": {"temperature": (43, 47), "vibration": (0.1, 0.5), "pressure": (0, 1), "power_consumption": (0.5, 2)},
    "warmup": {"temperature": (19.5, 48), "vibration": (0.7, 2.8), "pressure": (1.8, 6), "power_consumption": (5, 15)},
    "running": {"pressure": (5.5, 6.5), "power_consumption": (12, 20)},
    "setup": {"temperature": (34, 38), "vibration": (0.5, 2), "pressure": (3, 3), "power_consumption": (3, 8)},
    "planned_downtime": {"temperature": (22, 27), "vibration": (0, 0.2), "pressure": (0, 1), "power_consumption": (0.2, 1)},
    "unplanned_downtime": {"temperature": (22, 27), "vibration": (0, 0.2), "pressure": (0, 1), "power_consumption": (0.2, 1)},
    "maintenance": {"temperature": (23, 27), "vibration": (0, 0.1), "pressure": (0, 0), "power_consumption": (0, 0.5)},
    "cooldown": {"temperature": (19.5, 48), "vibration": (0, 2.2), "pressure": (1.8, 6), "power_consumption": (0, 5)},
}

# Fault effects used for injection: multiplier ranges of a limit or value.
FAULT_EFFECTS = {
    "temperature_spike": ("temperature", "max_temperature", 1.05, 1.25),
    "vibration_anomaly": ("vibration", "max_vibration", 1.1, 1.5),
    "pressure_drop": ("pressure", "optimal_pressure", 0.3, 0.6),
    "speed_fluctuation": ("speed_rpm", None, 200, 500),
    "power_surge": ("power_consumption", None, 1.5, 2.5),
}
FAULT_DURATION_S = (30, 180)
