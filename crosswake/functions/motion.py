"""Courses, velocities and the closest point of approach (CPA) of two vessels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from crosswake.functions.columns import Operand, as_column, holds
from crosswake.functions.geo import NAUTICAL_MILE_KM, Vector
from crosswake.functions.times import HOUR_S

KM_PER_S_PER_KNOT = NAUTICAL_MILE_KM / HOUR_S

# Maximum valid transponder readings; anything higher means "unknown".
MAX_COURSE_DEG = 359.9
MAX_HEADING_DEG = 359
MAX_SPEED_KNOTS = 102.2

# At or below this squared relative speed, in (km/s)^2, the distance between two vessels is treated as constant.
RELATIVE_VELOCITY_EPSILON = 1e-10


def is_course_known(cog: Operand) -> Column:
    """Check whether the course over ground is a valid reading. Never returns null."""
    return holds(as_column(cog).between(0.0, MAX_COURSE_DEG))


def course_or_zero(cog: Operand) -> Column:
    """Return the course, or 0 if it is unknown."""
    return F.when(is_course_known(cog), as_column(cog)).otherwise(0.0)


def course_difference(course1: Operand, course2: Operand) -> Column:
    """Return the smaller angle between two courses in the range 0 to 360 degrees."""
    abs_diff = F.abs(as_column(course1) - as_column(course2))
    return F.least(abs_diff, 360 - abs_diff)


def velocity_km_per_s(sog: Operand, course: Operand) -> Vector:
    """Build a velocity vector from speed over ground (``sog``, in knots) and course."""
    return Vector.towards(course, as_column(sog) * KM_PER_S_PER_KNOT)


def seconds_to_cpa(offset: Vector, velocity: Vector) -> Column:
    """Return the time to CPA for a vessel at ``offset`` with relative ``velocity``; negative if the CPA has passed.

    Returns null if the relative velocity is near zero.
    """
    squared_speed = velocity.east**2 + velocity.north**2
    return F.when(
        squared_speed > RELATIVE_VELOCITY_EPSILON,
        F.try_divide(-offset.dot(velocity), squared_speed),
    )


def projected_distance(offset: Vector, velocity: Vector, seconds: Operand) -> Column:
    """Return the distance between two vessels after ``seconds``, assuming constant velocities."""
    return offset.plus(velocity.times(seconds)).length()
