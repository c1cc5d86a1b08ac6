"""Canonical telemetry channels and the raw logger names they come from.

Every converted logger export carries the same 19 channels in the same order,
whatever order or spelling the raw header used.  Sample tables add ``LAF1``
(lambda) for bikes that carry the sensor.
"""

from __future__ import annotations

# The 19 canonical channels of a converted export, in output order.
CANONICAL = [
    "Time", "Lap", "Latitude", "Longitude", "Speed_kmh", "PBKF", "PBKR", "GYXAC",
    "GYPIAN", "Throttle_pct", "Lean_Angle", "Gear_Position", "RPM", "Wheel_Speed_F",
    "Wheel_Speed_R", "AFR", "TC_Intervention", "TRQPCTRD", "SLIP",
]

# Canonical channel -> raw logger header name.  Names missing here are
# logged under their canonical name.
RAW_NAME = {
    "Latitude": "GPS lat",
    "Longitude": "GPS lon",
    "Speed_kmh": "GPSspd",
    "Throttle_pct": "TPS",
    "Lean_Angle": "LeanAng",
    "Gear_Position": "GearPos",
    "RPM": "Ne",
    "Wheel_Speed_F": "VFW",
    "Wheel_Speed_R": "VRW",
    "AFR": "LAF",
    "TC_Intervention": "STRQTRG",
}


def raw_name(channel: str) -> str:
    return RAW_NAME.get(channel, channel)


# Channels holding whole numbers; all other channels are doubles.
INTEGER_CHANNELS = ("Lap", "Gear_Position", "TC_Intervention")

# Channels of the sample archive after ``Time`` and ``Lap``.
SIGNALS = [c for c in CANONICAL if c not in ("Time", "Lap")] + ["LAF1"]
DOUBLE_SIGNALS = [c for c in SIGNALS if c not in INTEGER_CHANNELS]

# Sample archive columns in table order.
SAMPLE_COLUMNS = ["session_id", "seq"] + CANONICAL + ["LAF1"]

# Lambda sensors report the ratio to stoichiometric; multiply to get AFR.
STOICHIOMETRIC_AFR = 14.7

# Traction-control channel codes.
TC_CODE = 34
ANTI_JERK_CODE = 81

# Ideal air/fuel band, both ends included.
IDEAL_AFR_LOW = 13.0
IDEAL_AFR_HIGH = 13.9

# Channels averaged by the comparison summary, in summary order.
SUMMARY_CHANNELS = [
    "Speed_kmh", "Throttle_pct", "Lean_Angle", "RPM", "LAF1", "PBKF", "GYPIAN",
    "TRQPCTRD", "SLIP",
]

# Chart panels: (panel, required channels, series).  A requirement given as a
# tuple is met by any one of its channels.  Each series is (name, expression
# key) where the key names a channel or one of the derived values "decel"
# (minus GYXAC) and "afr" (lambda-aware air/fuel ratio).
PANELS = [
    ("speed", ["Speed_kmh"], [("speed", "Speed_kmh")]),
    ("brake", ["PBKF", "PBKR", "GYXAC"], [("front", "PBKF"), ("rear", "PBKR"), ("decel", "decel")]),
    ("attitude", ["GYPIAN", "Lean_Angle"], [("pitch", "GYPIAN"), ("lean", "Lean_Angle")]),
    ("afr", [("AFR", "LAF1"), "Throttle_pct"], [("afr", "afr"), ("throttle", "Throttle_pct")]),
    ("engine", ["RPM", "Gear_Position"], [("rpm", "RPM"), ("gear", "Gear_Position")]),
    ("torque", ["TRQPCTRD"], [("torque_cut", "TRQPCTRD")]),
    ("slip", ["SLIP"], [("slip", "SLIP")]),
]
