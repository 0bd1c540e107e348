"""Storage layout of the datasets under a base directory."""

from ridecast import schemas
from ridecast.sources.compaction import CompactingTable
from ridecast.sources.stores import (
    AppendTable,
    ConnectorTable,
    DailyTable,
    DatedAppendTable,
    FileTable,
    PartitionedTable,
    SnapshotTable,
)


class Layout:
    """Input, output and checkpoint locations for all jobs.

    The models, the request store and its arrival log, and the two result stores are often
    shared with other systems, so each of their locations can be overridden.
    """

    def __init__(
        self,
        base: str,
        *,
        models: str | None = None,
        request_store: DatedAppendTable | AppendTable | ConnectorTable | None = None,
        request_arrivals: FileTable | ConnectorTable | None = None,
        result_store: DailyTable | ConnectorTable | None = None,
        stream_results: CompactingTable | ConnectorTable | None = None,
    ):
        self.base = base

        self.trip_files = f"{base}/incoming/trips"
        self.zone_file = f"{base}/incoming/zones.csv"
        self.finished_rides = f"{base}/incoming/finished_rides"
        self.form_posts = f"{base}/incoming/form_posts"
        self.messages = f"{base}/incoming/messages"

        self.parsed_lines = f"{base}/training/parsed_lines"
        self.parsed_zone_lines = f"{base}/training/parsed_zone_lines"
        self.zones = f"{base}/training/zones"
        self.features = f"{base}/training/features"
        self.file_features = PartitionedTable(
            f"{base}/training/file_features",
            schemas.FILE_FEATURES,
            column="source_file",
        )
        self.streamed_features = AppendTable(
            f"{base}/training/streamed_features", schemas.STREAMED_FEATURES
        )
        self.borough_indexes = f"{base}/training/borough_indexes"
        self.assembler = f"{base}/training/assembler"
        self.models = models or f"{base}/models"
        self.challengers = f"{base}/challengers"

        self.holdout_errors = f"{base}/monitoring/holdout_errors"
        self.weekly_errors = SnapshotTable(
            f"{base}/monitoring/weekly_errors", schemas.WEEKLY_ERRORS
        )
        self.hourly_health = SnapshotTable(
            f"{base}/monitoring/hourly_health", schemas.HOURLY_HEALTH
        )

        self.request_store = request_store or DatedAppendTable(
            f"{base}/scoring/request_store", schemas.REQUESTS
        )
        self.request_arrivals = request_arrivals or FileTable(
            f"{base}/incoming/request_arrivals", schemas.REQUEST_ARRIVALS
        )
        self.daily_requests = DailyTable(
            f"{base}/scoring/daily_requests", schemas.REQUESTS
        )
        self.daily_results = DailyTable(
            f"{base}/scoring/daily_results", schemas.RESULTS
        )
        self.result_store = result_store or DailyTable(
            f"{base}/scoring/result_store", schemas.RESULTS
        )
        self.stream_results = stream_results or CompactingTable(
            f"{base}/scoring/stream_results", schemas.STREAM_RESULTS
        )
        self.decoded_messages = AppendTable(
            f"{base}/scoring/decoded_messages", schemas.DECODED_MESSAGES
        )
        self.backlog_results = f"{base}/scoring/backlog_results"
        self.all_results = f"{base}/scoring/all_results"

        self.streamed_bad_lines = AppendTable(
            f"{base}/set_aside/trip_lines", schemas.BAD_LINES
        )
        self.unusable_files = f"{base}/set_aside/trip_files"
        self.stray_posts = AppendTable(
            f"{base}/set_aside/form_posts", schemas.FORM_POSTS
        )
        self.unscored_requests = DailyTable(
            f"{base}/set_aside/requests", schemas.UNSCORED_REQUESTS
        )
        self.unscored_backlog = f"{base}/set_aside/backlog"
        self.unscored_messages = CompactingTable(
            f"{base}/set_aside/messages", schemas.UNSCORED_MESSAGES
        )

        self.progress = f"{base}/progress"

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location for the named stream's offsets and state."""
        return f"{self.base}/checkpoints/{stream_name}"
