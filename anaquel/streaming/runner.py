"""Publishes each micro-batch of a stream to a store exactly once.

State that never expires is kept in the stream's published tables rather than in Spark's state
store. The state store would only duplicate those tables, and stateful queries run without adaptive
query execution, which handles skewed join keys. Large tables are bucketed by their lookup key, so
a small batch reads only the buckets it needs.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from anaquel.scratch import short_lived_tables
from anaquel.store import Output, Store


def publish_batches(
    stream: DataFrame,
    store: Store,
    job_name: str,
    build_outputs: Callable[[DataFrame], Mapping[str, Output]],
    trigger: Mapping[str, object],
) -> StreamingQuery:
    """Start a query that publishes ``build_outputs(batch)`` as one version per micro-batch.

    The batch id is committed with that version. If Spark replays a batch because the query stopped
    before completing its checkpoint, the batch is recognized as already applied and skipped.
    """
    progress_key = f"{job_name}_batch"
    checkpoint_dir = f"_checkpoints/{job_name}"
    if progress_key in store.progress and not store.folder.exists(checkpoint_dir):
        raise FileNotFoundError(
            f"cannot resume without {store.folder.path(checkpoint_dir)}"
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id > store.progress.get(progress_key, -1):
            with short_lived_tables():
                store.publish(build_outputs(batch), progress={progress_key: batch_id})
        else:
            # A stateful query must still evaluate a replayed batch to update Spark's state store.
            batch.write.format("noop").mode("append").save()

    writer = stream.writeStream.foreachBatch(process_batch)
    writer = writer.option("checkpointLocation", store.folder.path(checkpoint_dir))
    return (writer.trigger(**trigger) if trigger else writer).start()
