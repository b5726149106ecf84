"""Rules of the road-safety release: keys, codes, bounds and column lists.

These values describe the published data set and decide the results of the
cleaning and checking jobs, so they are stated once here and passed to the
schema-generic operators.
"""

from __future__ import annotations

from dataclasses import dataclass

# Codes the release uses for "missing / not known" in integer columns.
SENTINEL_CODES: tuple[int, ...] = (-1, 97, 98, 99, 997, 998, 999)

# Posted speed limits (mph) that are valid values of speed_limit.
ALLOWED_SPEED_LIMITS: tuple[int, ...] = (5, 10, 15, 20, 30, 40, 50, 60, 70, 80)


@dataclass(frozen=True)
class BoundingBox:
    """Inclusive latitude / longitude box."""

    lat_min: float
    lat_max: float
    lon_min: float
    lon_max: float


# National bounding box used to drop clearly misplaced collisions.
NATIONAL_BOX = BoundingBox(lat_min=49.8, lat_max=60.9, lon_min=-8.7, lon_max=1.8)


@dataclass(frozen=True)
class RangeRule:
    """A plausible inclusive range for a numeric column."""

    column: str
    lo: float
    hi: float


# Plausibility ranges checked by the inspection job, in report order.
RANGE_RULES: tuple[RangeRule, ...] = (
    RangeRule("latitude", -90, 90),
    RangeRule("longitude", -180, 180),
    RangeRule("collision_year", 2010, 2100),
    RangeRule("age_of_driver", 0, 110),
    RangeRule("age_of_vehicle", 0, 80),
    RangeRule("engine_capacity_cc", 0, 12000),
)

COLLISION_KEY = "collision_index"
VEHICLE_KEYS: tuple[str, ...] = ("collision_index", "vehicle_reference")
CASUALTY_KEYS: tuple[str, ...] = ("collision_index", "vehicle_reference", "casualty_reference")
REFERENCE_COLUMNS: tuple[str, ...] = (COLLISION_KEY, "vehicle_reference", "casualty_reference")

# Parent columns carried into the child tables, in output order.
CONTEXT_COLUMNS: tuple[str, ...] = (
    "collision_index",
    "collision_year",
    "collision_ref_no",
    "latitude",
    "longitude",
    "police_force",
    "collision_severity",
    "number_of_vehicles",
    "number_of_casualties",
    "speed_limit",
    "light_conditions",
    "weather_conditions",
    "urban_or_rural_area",
)

# Coded columns whose value distributions the inspection reports.
CATEGORICAL_COLUMNS: tuple[str, ...] = (
    "collision_severity",
    "day_of_week",
    "road_type",
    "speed_limit",
    "weather_conditions",
    "light_conditions",
    "urban_or_rural_area",
    "vehicle_type",
    "vehicle_manoeuvre",
    "casualty_severity",
    "casualty_type",
)

# Collision condition columns decoded into labels for the readable view.
DECODED_COLLISION_COLUMNS: tuple[str, ...] = (
    "collision_severity",
    "day_of_week",
    "road_type",
    "speed_limit",
    "light_conditions",
    "weather_conditions",
    "road_surface_conditions",
    "urban_or_rural_area",
)

# Raw table names on disk and the labels reports use for them.
TABLES: tuple[str, ...] = ("collisions", "vehicles", "casualties")
TABLE_LABELS: dict[str, str] = {
    "collisions": "Collisions",
    "vehicles": "Vehicles",
    "casualties": "Casualties",
}

# Columns of the raw tables that hold text or positions; all others hold whole numbers.
TEXT_COLUMNS: tuple[str, ...] = (
    "collision_index",
    "collision_ref_no",
    "date",
    "time",
    "local_authority_ons_district",
    "lsoa_of_accident_location",
    "generic_make_model",
    "lsoa_of_driver",
    "lsoa_of_casualty",
)
POSITION_COLUMNS: tuple[str, ...] = ("longitude", "latitude")


def column_type(name: str) -> str:
    """Declared type of a raw table's column."""
    return "string" if name in TEXT_COLUMNS else "double" if name in POSITION_COLUMNS else "bigint"


# Default sizes of the inspection report.
TOP_K = 12
EXAMPLES_K = 10
PREVIEW_K = 6
SAMPLE_ROWS = 1000
CAPPED_ROWS = 300_000
