"""Refresh a lake from a dataset directory by replaying its loads one at a time."""

from collections.abc import Iterator

from tempolake.lake import Lake
from tempolake.model import EMPTY_LOAD, Feed
from tempolake.plans.refresh import LakePlan, SourceOpener, refresh_lake
from tempolake.sources.changes import FrameSource
from tempolake.sources.dataset import Dataset


def source_as_of_load(dataset: Dataset, load_no: int, *feeds: Feed) -> SourceOpener:
    """Return a source opener that reads the feeds as of the given load, inclusive."""
    feeds_by_name = {feed.name: feed for feed in feeds}
    return lambda spec: FrameSource(dataset.through(feeds_by_name[spec.table], load_no))


def refresh_after_each_delivery(
    dataset: Dataset, lake: Lake, plan: LakePlan, *feeds: Feed
) -> Iterator[int]:
    """Refresh all layers once per load found in any of the feeds, yielding the load number.

    If there are no loads, a single refresh still runs to create the tables.
    """
    load_numbers = dataset.load_numbers(*feeds)
    for load_no in load_numbers or [EMPTY_LOAD]:
        refresh_lake(lake, source_as_of_load(dataset, load_no, *feeds), plan)
        if load_numbers:
            yield load_no
