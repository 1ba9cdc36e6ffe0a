"""Limits on the number of rows a client can request."""

from dataclasses import dataclass


@dataclass(frozen=True)
class ListLimit:
    """The default and maximum number of rows in a result list."""

    default: int
    maximum: int

    def clamp(self, requested: int | None) -> int:
        """Return `requested` clamped to [1, maximum], or the default if it is None."""
        return (
            self.default if requested is None else max(1, min(requested, self.maximum))
        )


RANKING_LIMIT = ListLimit(default=5, maximum=20)
LATEST_PRICES_LIMIT = ListLimit(default=200, maximum=500)
INTRADAY_BARS_LIMIT = ListLimit(default=120, maximum=500)
DAILY_PRICES_LIMIT = ListLimit(default=30, maximum=365)
PREDICTIONS_LIMIT = ListLimit(default=10, maximum=100)
NEWS_LIMIT = ListLimit(default=50, maximum=200)
