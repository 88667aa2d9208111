"""Trip model specifications. Each starts with a fleet-only stage that serves as its baseline."""

import math

from cabcarbon.models.features import TIME_OF_WEEK, ZONE_PAIR
from cabcarbon.models.staged import ModelSpec, Stage

BY_FLEET = Stage(("fleet",))

# Defaults for a fleet with no training data.
TYPICAL_MILES = 2.0
TYPICAL_MINUTES = 12.0
TYPICAL_FARE = 10.0
TYPICAL_HEAVY_SHARE = 0.1

DISTANCE_AT_BOOKING = ModelSpec(
    target="log_miles",
    start=math.log(TYPICAL_MILES),
    stages=(
        BY_FLEET,
        Stage(("pulocationid", "within_zone"), prior_rows=5),
        Stage(("dolocationid", "within_zone"), prior_rows=5),
        Stage(ZONE_PAIR, prior_rows=0.1, takeover=1.0),
    ),
)

# Fare also predicts distance, but is excluded because the relationship shifts when tariffs change.
DISTANCE_AFTER_TRIP = ModelSpec(
    target="log_miles",
    start=math.log(TYPICAL_MILES),
    stages=(
        BY_FLEET,
        Stage(("duration_band",), prior_rows=3),
        Stage(TIME_OF_WEEK, prior_rows=10),
        Stage(ZONE_PAIR, prior_rows=0.5, takeover=0.7),
    ),
)

DURATION = ModelSpec(
    target="log_minutes",
    start=math.log(TYPICAL_MINUTES),
    stages=(
        BY_FLEET,
        Stage(("distance_band",), prior_rows=3),
        Stage(TIME_OF_WEEK, prior_rows=10),
        Stage(("pulocationid",), prior_rows=50),
    ),
)

HEAVY_AT_PICKUP = ModelSpec(
    target="heavy",
    start=TYPICAL_HEAVY_SHARE,
    stages=(
        BY_FLEET,
        Stage(("pulocationid",), prior_rows=60),
        Stage(("hour_of_day",), prior_rows=100),
    ),
    by_median=False,
)
