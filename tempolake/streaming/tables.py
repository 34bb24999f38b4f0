"""Registry of live tables by name."""

from tempolake.streaming.enriched_plays import EnrichedPlays
from tempolake.streaming.hourly_devices import HourlyDevices
from tempolake.streaming.plays_after_update import PlaysAfterUpdate
from tempolake.streaming.sessions import Sessions
from tempolake.streaming.track_totals import TrackTotals
from tempolake.streaming.trending_tracks import TrendingTracks

LIVE_TABLES = {
    "enriched_plays": EnrichedPlays,
    "hourly_devices": HourlyDevices,
    "plays_after_update": PlaysAfterUpdate,
    "sessions": Sessions,
    "track_totals": TrackTotals,
    "trending_tracks": TrendingTracks,
}
