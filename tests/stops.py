"""Runs a stream with stops and restarts, to show that it recovers."""

from __future__ import annotations

import time

from kpiforge.streaming.runner import run_to_end, state_partitions


def with_stops(stops: int, wait_s: float = 120.0):
    """A runner that stops the stream ``stops`` times before letting it run to the end.

    Stops alternate between the middle of a running batch and the gap after a finished one.
    """

    def run(make_stream, sink, checkpoint, output_mode):
        for i in range(stops):
            writer = make_stream().writeStream.outputMode(output_mode).foreachBatch(sink)
            writer = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
            with state_partitions(make_stream().sparkSession):
                query = writer.start()
            until = time.time() + wait_s
            while query.isActive and time.time() < until:
                if query.status.get("isTriggerActive") if i % 2 == 0 else query.recentProgress:
                    break
                time.sleep(0.02)
            query.stop()
        run_to_end(make_stream, sink, checkpoint, output_mode)

    return run
