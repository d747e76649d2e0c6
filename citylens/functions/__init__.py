"""Column expressions used by the operators and jobs."""

from citylens.functions.geo import (
    EARTH_RADIUS_KM,
    SEARCH_RADIUS_KM,
    cell_of,
    from_unit_vector,
    grid_cell_size,
    haversine_km,
    neighbour_cells,
    unit_vector,
    valid_coordinates,
)
from citylens.functions.text import (
    field,
    fill_blank,
    is_empty,
    is_integer,
    is_number,
    raw_fields,
    strip_edges,
    to_double,
    unquote,
    with_fields,
)
from citylens.functions.weights import (
    block_key,
    constant_weight,
    felony_weight,
    line_tokens,
    station_weight,
)

__all__ = [
    "EARTH_RADIUS_KM", "SEARCH_RADIUS_KM", "cell_of", "from_unit_vector", "grid_cell_size",
    "haversine_km", "neighbour_cells", "unit_vector", "valid_coordinates",
    "field", "fill_blank", "is_empty", "is_integer", "is_number", "raw_fields", "strip_edges",
    "to_double", "unquote", "with_fields",
    "block_key", "constant_weight", "felony_weight", "line_tokens", "station_weight",
]
