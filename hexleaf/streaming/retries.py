"""Stateful retry scheduling: attempt each scene immediately, then retry with exponential backoff."""

from collections.abc import Iterable, Iterator
from datetime import timedelta
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

# A signal with a null `finished_at` requests a scene. Otherwise it holds the `tried_at` of the attempt that finished it.
SIGNAL_SCHEMA = "scene_id string, finished_at bigint"

# State is keyed by shard, so this must not change once a stream has a checkpoint.
_NUM_SHARDS = 1024


class RetryPolicy(NamedTuple):
    """Exponential backoff settings.

    The second attempt runs in the next micro-batch, the third after `first_wait`, and the delay doubles from there.
    With the defaults, the last attempt runs about sixteen weeks after the first.
    """

    first_wait: timedelta = timedelta(minutes=10)
    attempts: int = 16

    def milliseconds_after(self, attempt: int) -> int:
        return (
            1
            if attempt == 1
            else max(
                1, self.first_wait * 2 ** (attempt - 2) // timedelta(milliseconds=1)
            )
        )


def schedule_attempts(
    signals_df: DataFrame, retry_policy: RetryPolicy = RetryPolicy()
) -> DataFrame:
    """Turn a `SIGNAL_SCHEMA` stream into due attempts with columns `scene_id`, `attempt` (1-based) and `tried_at`.

    A scene is evicted from state when it finishes or exhausts its attempts. A new request resets its attempt count.
    Timeouts use processing time and there is no watermark, so late signals are never dropped.

    State is keyed by shard, with the timeout set by the shard's next due scene, because the per-key overhead of
    calling into Python far exceeds the cost of tracking a scene.
    """

    def update_shard_state(
        _: tuple, batches: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        now_ms = state.getCurrentProcessingTimeMs()
        pending = (
            {scene_id: entry for scene_id, *entry in zip(*state.get)}
            if state.exists
            else {}
        )
        finish_times = {}
        for batch in batches:
            for scene_id, finished_at in zip(
                batch["scene_id"].tolist(), batch["finished_at"].tolist()
            ):
                if pd.isna(finished_at):
                    pending[scene_id] = (now_ms, 1, -1)
                else:
                    finish_times[scene_id] = max(
                        finish_times.get(scene_id, -1), finished_at
                    )
        due_attempts, next_state = [], []
        for scene_id, (requested_at, attempt, due_at) in pending.items():
            if due_at >= now_ms and scene_id not in finish_times:
                next_state.append((scene_id, requested_at, attempt, due_at))
            elif attempt == 1 or finish_times.get(scene_id, -1) < requested_at:
                due_attempts.append((scene_id, attempt, now_ms))
                if attempt < retry_policy.attempts:
                    next_state.append(
                        (
                            scene_id,
                            requested_at,
                            attempt + 1,
                            now_ms + retry_policy.milliseconds_after(attempt),
                        )
                    )
        if next_state:
            state.update(tuple(map(list, zip(*next_state))))
            state.setTimeoutDuration(
                max(1, min(due_at for *_, due_at in next_state) - now_ms)
            )
        else:
            state.remove()
        if due_attempts:
            yield pd.DataFrame(
                due_attempts, columns=["scene_id", "attempt", "tried_at"]
            )

    output_schema = "scene_id string, attempt int, tried_at bigint"
    state_schema = "scene_id array<string>, asked_at array<bigint>, next_attempt array<int>, due_at array<bigint>"
    sharded_df = signals_df.where("scene_id IS NOT NULL").selectExpr(
        "*", f"pmod(xxhash64(scene_id), {_NUM_SHARDS}) AS shard"
    )
    timeout = GroupStateTimeout.ProcessingTimeTimeout
    return sharded_df.groupBy("shard").applyInPandasWithState(
        update_shard_state, output_schema, state_schema, "update", timeout
    )
