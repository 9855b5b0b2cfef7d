"""Helpers for collecting shuffle metrics and generating a graph to measure them on."""

import random
from contextlib import contextmanager
from dataclasses import dataclass


@dataclass
class ShuffleMetrics:
    rows: int = 0
    bytes: int = 0


def _get_stage_state(spark):
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore(), context.dagScheduler().nextStageId()


@contextmanager
def shuffled(spark):
    """Yield shuffle write metrics for all stages run inside the block, populated on exit."""
    metrics, (_, first_stage_id) = ShuffleMetrics(), _get_stage_state(spark)
    yield metrics
    status_store, next_stage_id = _get_stage_state(spark)
    for stage_id in range(first_stage_id, next_stage_id):
        if spark.sparkContext.statusTracker().getStageInfo(stage_id):
            stage = status_store.lastStageAttempt(stage_id)
            metrics.rows += stage.shuffleWriteRecords()
            metrics.bytes += stage.shuffleWriteBytes()


def make_random_edges(pages=400, links=25):
    """Generate ``links`` distinct random outgoing edges per page, with no self-loops."""
    rng = random.Random(7)
    return [
        (page, (page + offset) % pages)
        for page in range(pages)
        for offset in rng.sample(range(1, pages), links)
    ]
