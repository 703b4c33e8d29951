"""Job parameters, with defaults for mainland Portugal."""

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Thresholds:
    """Thresholds for landing detection.

    Attributes:
        approach_km: maximum distance from an airport for a state to be included in its tracks.
        landing_km: maximum distance at which a ground flag change counts as a runway movement.
        gap_seconds: session timeout; a longer gap in a track starts a new session.
        max_slice_seconds: maximum time span of a track processed by a single task.
        max_slice_rows: hourly state count above which an ICAO address's data is split further.

    The last two only control partitioning and never affect results. Jobs compare thresholds
    between runs by ``repr``, which omits ``max_slice_rows`` since no stored table depends on it.
    """

    approach_km: float = 40.0
    landing_km: float = 10.0
    gap_seconds: int = 3600
    max_slice_seconds: int = 3600
    max_slice_rows: int = field(default=5_000_000, repr=False)

    def __post_init__(self) -> None:
        if self.approach_km <= 0 or self.landing_km < 0:
            raise ValueError("approach_km must be positive and landing_km not negative")
        if min(self.gap_seconds, self.max_slice_seconds, self.max_slice_rows) < 1:
            raise ValueError("the gap and the slice limits must be at least 1")

    @property
    def slice_seconds(self) -> int:
        """Time slice width, capped at the session gap so that no session starts mid-slice."""
        return min(self.gap_seconds, self.max_slice_seconds)


@dataclass(frozen=True)
class BoundingBox:
    """A latitude and longitude range in degrees, with inclusive bounds."""

    south: float
    north: float
    west: float
    east: float

    def __post_init__(self) -> None:
        if self.south > self.north or self.west > self.east:
            raise ValueError(
                "a bounding box runs from south to north and from west to east"
            )


@dataclass(frozen=True)
class Airport:
    """An airport configured manually rather than loaded from a table."""

    code: str
    latitude: float
    longitude: float
    station_id: str | None = None


# The national bounding box, the three main airports with their nearest weather stations, and the
# traffic ring radii in km.
NATIONAL_BOX = BoundingBox(south=36.9, north=42.2, west=-9.6, east=-6.0)
LISBON = Airport("LIS", 38.7742, -9.1342, "1210580")
PORTO = Airport("OPO", 41.2421, -8.6789, "1200545")
FARO = Airport("FAO", 37.0144, -7.9659, "1200554")
MAIN_AIRPORTS = (LISBON, PORTO, FARO)
RING_RADII_KM = (10, 20, 40)

DEFAULT_THRESHOLDS = Thresholds()
