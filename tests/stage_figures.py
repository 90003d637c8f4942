"""Capture stage metrics from Spark's status store for a block of code."""

from contextlib import contextmanager
from typing import NamedTuple


class StageMetrics(NamedTuple):
    tasks: int
    rows_received: int
    rows_shuffled: int
    rows_written: int


@contextmanager
def recorded_stages(spark):
    """Yield a list that is populated on exit with metrics for the stages run inside the block."""
    sc = spark.sparkContext
    jvm_sc = sc._jsc.sc()

    def iter_stages_newest_first():
        jvm_sc.listenerBus().waitUntilEmpty()
        empty_quantiles = sc._gateway.new_array(sc._jvm.double, 0)
        stage_iterator = (
            jvm_sc.statusStore()
            .stageList([], False, False, empty_quantiles, [])
            .iterator()
        )
        while stage_iterator.hasNext():
            yield stage_iterator.next()

    baseline_stage_id = next(
        (stage.stageId() for stage in iter_stages_newest_first()), -1
    )
    stages = []
    yield stages
    for stage in iter_stages_newest_first():
        if stage.stageId() <= baseline_stage_id:
            break
        stages.append(
            StageMetrics(
                stage.numTasks(),
                stage.shuffleReadRecords(),
                stage.shuffleWriteRecords(),
                stage.outputRecords(),
            )
        )


def rows_shuffled(stages):
    return sum(stage.rows_shuffled for stage in stages)


def rows_written(stages):
    return sum(stage.rows_written for stage in stages)
