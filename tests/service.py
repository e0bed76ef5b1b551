"""In-process fakes of the catalog and activity services, returning synthetic test data."""

import json
from dataclasses import dataclass

from tests.building import item
from viewledger.sources.calls import ApiResponse


@dataclass(frozen=True)
class FakeService:
    """Serve playlists of the given sizes. Video IDs are the playlist's first word plus an index."""

    sizes: dict[str, int]

    def __call__(self, kind: str, channel_id: str, parameters: dict) -> ApiResponse:
        if kind == "playlist":
            playlist_id = parameters["playlistId"]
            start = int(parameters.get("pageToken", 0))
            if playlist_id not in self.sizes:
                return ApiResponse(None, error="timed out")
            end = min(start + int(parameters["maxResults"]), self.sizes[playlist_id])
            ids = [f"{playlist_id.split()[0]}{i}" for i in range(start, end)]
            body = {
                "items": [{"contentDetails": {"videoId": video_id}} for video_id in ids]
            }
            body["nextPageToken"] = str(end) if end < self.sizes[playlist_id] else None
        elif kind == "videos":
            body = {
                "items": [item(video_id) for video_id in parameters["id"].split(",")]
            }
        elif kind == "video_report":
            ids = parameters["filters"].removeprefix("video==").split(",")
            body = {
                "rows": [
                    [id_, 1, 1, 1, 1, 1, 1]
                    for id_ in ids[: int(parameters["maxResults"])]
                ]
            }
        else:
            body = {"rows": [["SUGGESTED", int(parameters["startDate"][-2:]), 0.5]]}
        return ApiResponse(200, body=json.dumps(body))


@dataclass(frozen=True)
class FaultyService(FakeService):
    """Inject a fixed response for selected (kind, channel_id) pairs."""

    faults: dict[tuple[str, str], ApiResponse]

    def __call__(self, kind: str, channel_id: str, parameters: dict) -> ApiResponse:
        return self.faults.get((kind, channel_id)) or super().__call__(
            kind, channel_id, parameters
        )
