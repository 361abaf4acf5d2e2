"""Tests that large actions run sequentially so their shuffle files do not accumulate."""

import time

from tablewright import runtime


def test_map_throttled_releases_shuffles_between_large_actions(spark, monkeypatch):
    events = []
    monkeypatch.setattr(runtime, "release_shuffles", lambda _: events.append("freed"))

    def run_action(action_id: int) -> int:
        events.append(action_id)
        time.sleep(0.05)
        return -action_id

    assert runtime.map_throttled(
        spark, run_action, [1, 2, 3], runtime.MAX_CONCURRENT_ROWS
    ) == [-1, -2, -3]
    assert events == [1, "freed", 2, "freed", 3, "freed"]
