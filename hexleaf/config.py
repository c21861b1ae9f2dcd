"""Business rules and storage layout settings shared by all jobs."""

import tomllib
from dataclasses import dataclass, replace
from datetime import UTC, date, datetime, timedelta
from typing import NamedTuple

# Run id shared by all manually triggered runs. These are never resumed or aggregated as a single run.
MANUAL_RUN_ID = "manual"


class Interval(NamedTuple):
    """A range of UTC dates from `start` (inclusive) to `end` (exclusive)."""

    start: date
    end: date

    def steps(self, days: int = 1) -> list["Interval"]:
        """Split the interval into chunks of `days` days; the last may be shorter."""
        starts = (
            self.start + timedelta(n)
            for n in range(0, (self.end - self.start).days, days)
        )
        return [
            Interval(start, min(start + timedelta(days), self.end)) for start in starts
        ]


class BoundingBox(NamedTuple):
    """A bounding box in WGS84 degrees."""

    west: float
    south: float
    east: float
    north: float


class PixelWindow(NamedTuple):
    """A raster window, defined by its top-left corner and its size in pixels."""

    row: int
    col: int
    height: int
    width: int


@dataclass(frozen=True)
class Settings:
    """Pipeline-wide settings. Jobs use `as_of` instead of the system clock, so every run is reproducible."""

    as_of: datetime = datetime(2026, 10, 1, tzinfo=UTC)

    # Filters that select catalog items for the scene manifest.
    collection: str = "sentinel-2-l2a"
    max_cloud_pct: float = 80.0
    archive: Interval = Interval(date(2025, 1, 1), date(2026, 10, 1))

    # Side length, in pixels, of the square blocks that rasters are stored in; 512 suits full-size scenes.
    block_size: int = 32
    hexagon_edge_m: float = 1455.0
    h3_resolution: int = 7
    grid_buffer_m: float = 5000.0

    # Criteria that measurements must meet to be compared. The summer bounds are inclusive (month, day) pairs.
    calendar: Interval = Interval(date(2025, 1, 1), date(2027, 1, 1))
    summer_first_day: tuple[int, int] = (6, 15)
    summer_last_day: tuple[int, int] = (8, 31)
    growing_months: tuple[int, int] = (5, 9)
    max_land_water_pct: float = 90.0
    min_coverage_pct: float = 70.0
    min_clear_pct: float = 70.0
    full_tile_pct: float = 95.0

    # Year-over-year comparison settings and change label thresholds.
    base_year: int = 2025
    target_year: int = 2026
    min_summer_observations: int = 4
    loss_max: float = -0.1
    peak_max: float = 0.35
    delta_peak_max: float = -0.2
    excess_max: float = -0.1
    neighbour_max: float = -0.05
    regrowth_peak_min: float = 0.5

    # Thresholds for data quality checks and alerts.
    max_nodata_gap_pct: float = 5.0
    max_fact_age_days: int = 14
    min_observed_cells_pct: int = 90
    min_latest_clear_pct: float = 10.0
    alert_days: int = 7
    slow_stage_seconds: float = 60.0
    slow_stage_factor: float = 3.0

    # Lookback window for incremental updates of the fact table.
    lookback_days: int = 30

    def __post_init__(self) -> None:
        if self.block_size < 2 or self.block_size % 2:
            raise ValueError(
                "block_size must be even, so that halving a raster never crosses a block"
            )
        if not 1 <= self.h3_resolution <= 12:
            raise ValueError("h3_resolution must be from 1 to 12")
        if self.as_of.tzinfo is None:
            raise ValueError("as_of needs a time zone")
        if self.base_year >= self.target_year:
            raise ValueError("base_year must come before target_year")

    @property
    def years(self) -> tuple[int, int]:
        return self.base_year, self.target_year

    @property
    def season_months(self) -> range:
        """The range of months covering both the summer window and the growing season."""
        months = (
            *self.growing_months,
            self.summer_first_day[0],
            self.summer_last_day[0],
        )
        return range(min(months), max(months) + 1)

    @property
    def model_rules(self) -> str:
        """The serialized settings that stored models depend on. Excludes `as_of` and `archive`, which change daily."""
        return repr(
            {
                name: value
                for name, value in vars(self).items()
                if name not in ("as_of", "archive")
            }
        )

    def until(self, last_day: date) -> "Settings":
        """Return a copy whose archive ends on `last_day` and whose calendar runs at least to the end of that year."""
        calendar = self.calendar._replace(
            end=max(self.calendar.end, date(last_day.year + 1, 1, 1))
        )
        return replace(
            self,
            archive=self.archive._replace(end=last_day + timedelta(1)),
            calendar=calendar,
        )

    @classmethod
    def from_toml(cls, text: str) -> "Settings":
        """Override the defaults with the top-level keys of a TOML document; pairs are written as arrays."""
        overrides = tomllib.loads(text)
        for name, value in overrides.items():
            if isinstance(value, list):
                is_interval = isinstance(getattr(cls, name, None), Interval)
                overrides[name] = Interval(*value) if is_interval else tuple(value)
        return cls(**overrides)


DEFAULT_SETTINGS = Settings()
