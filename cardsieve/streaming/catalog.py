"""Registry of streaming jobs, keyed by name."""

from cardsieve.streaming.alerts import DeduplicatedAlerts, RetroactiveAlerts
from cardsieve.streaming.base import StreamingJob
from cardsieve.streaming.card_testing import CardTestingBursts
from cardsieve.streaming.file_screening import FileScreening
from cardsieve.streaming.incidents import FraudIncidents
from cardsieve.streaming.live_counts import HourlyHitCounts, RunningReports
from cardsieve.streaming.live_screening import LiveScreening
from cardsieve.streaming.watch_list_upserts import WatchListUpserts

JOBS: dict[str, type[StreamingJob]] = {
    "screen_files": FileScreening,
    "running_reports": RunningReports,
    "hourly_hit_counts": HourlyHitCounts,
    "deduplicated_alerts": DeduplicatedAlerts,
    "retroactive_alerts": RetroactiveAlerts,
    "card_testing_bursts": CardTestingBursts,
    "fraud_incidents": FraudIncidents,
    "watch_list_upserts": WatchListUpserts,
    "live_list_screening": LiveScreening,
}
