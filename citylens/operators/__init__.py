"""Relational building blocks shared by the jobs."""

from citylens.operators.centroid import spherical_centroids
from citylens.operators.fenced import fenced_means, quartile_positions
from citylens.operators.radius import nearest_anywhere, nearest_within, radius_join
from citylens.operators.scaling import minmax_scale, share_of_total

__all__ = [
    "spherical_centroids", "fenced_means", "quartile_positions", "nearest_anywhere", "nearest_within", "radius_join",
    "minmax_scale", "share_of_total",
]
