"""Analysis settings shared by all jobs."""

from dataclasses import dataclass
from datetime import timedelta

# (user agent substring, browser class) pairs. The first match wins, so order matters:
# Chrome's user agent also contains "Safari".
BROWSER_RULES = (
    ("Chrome", "Chrome"),
    ("Firefox", "Firefox"),
    ("Safari", "Safari"),
    ("bot", "Bot"),
)

# String prefixes of IP addresses classified as internal.
INTERNAL_PREFIXES = ("10.", "192.168.", "172.16.")


@dataclass(frozen=True)
class Settings:
    """Configuration for windowing, request classification and alert thresholds.

    Attributes:
        window: Duration of a metrics window. Must divide a day evenly, since stores are partitioned by day.
        lateness: How long after its end a window accepts late records, in jobs that finalize windows.
        horizon: How long after a window ends a running aggregate retains its state. Records for evicted
            windows are dropped. ``None`` disables eviction, so state grows without bound.
        frame: Number of rows in a moving average, including the current row. Output columns keep
            the ``_ma3`` suffix regardless of frame size, because dashboards depend on their names.
        traffic_factor: Flag a traffic spike when requests exceed this multiple of the average request count.
        error_factor: Flag an error spike when errors exceed this multiple of the average request count.
        bandwidth_factor: Flag a bandwidth spike when bytes exceed this multiple of their baseline.
        client_limit: Raise an alert when a client exceeds this many requests in one window.
        browser_rules: Ordered (user agent substring, browser class) pairs.
        internal_prefixes: IP address prefixes of internal networks.
    """

    window: timedelta = timedelta(minutes=5)
    lateness: timedelta = timedelta(minutes=10)
    horizon: timedelta | None = None
    frame: int = 3
    traffic_factor: float = 2.0
    error_factor: float = 0.1
    bandwidth_factor: float = 3.0
    client_limit: int = 20
    browser_rules: tuple[tuple[str, str], ...] = BROWSER_RULES
    internal_prefixes: tuple[str, ...] = INTERNAL_PREFIXES

    def __post_init__(self) -> None:
        one_second = timedelta(seconds=1)
        if (
            self.window < one_second
            or self.window % one_second
            or timedelta(days=1) % self.window
        ):
            raise ValueError(
                f"window must be whole seconds and divide a day, got {self.window}"
            )
        if self.frame < 1:
            raise ValueError(f"frame must be at least 1, got {self.frame}")


DEFAULTS = Settings()
