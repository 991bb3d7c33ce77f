"""Column expressions used across the jobs. Every helper returns a Column."""

from bedwatch.functions.arith import rounded_ratio, saturation_aggs, saturation_columns
from bedwatch.functions.regions import (
    PHONE_PREFIX_REGIONS,
    address_region,
    district,
    phone_region,
    province_region,
)
from bedwatch.functions.status import bed_status
from bedwatch.functions.text import parse_count, parse_flag, parse_plain_decimal, strip_ws
from bedwatch.functions.time import (
    floor_hour,
    instant_to_local,
    local_micros,
    local_to_instant_micros,
    parse_local_iso,
)

__all__ = [
    "PHONE_PREFIX_REGIONS",
    "address_region",
    "bed_status",
    "district",
    "floor_hour",
    "instant_to_local",
    "local_micros",
    "local_to_instant_micros",
    "parse_count",
    "parse_flag",
    "parse_local_iso",
    "parse_plain_decimal",
    "phone_region",
    "province_region",
    "rounded_ratio",
    "saturation_aggs",
    "saturation_columns",
    "strip_ws",
]
