"""Stream large volumes of text through Python workers with bounded memory and without deadlocks."""

from collections import deque
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from threading import Event

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

BATCH_BYTES = 8 << 20
STALL_TIMEOUT_SECONDS = 2.0
_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

BatchFunction = Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def with_prefetch_on_stall(
    func: BatchFunction, patience: float = STALL_TIMEOUT_SECONDS
) -> BatchFunction:
    """Wrap `func` to prefetch an input batch every `patience` seconds while sending a result is blocked.

    A worker and its executor share one TCP connection. If the worker's receive buffer overflows while it is sending,
    Linux may drop the ACKs it is waiting for until it reads again, which would deadlock both sides.
    """

    def wrapper(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source, read_futures = iter(batches), deque()

        def submit_read() -> None:
            read_futures.append(reader.submit(next, source, None))

        def iter_inputs() -> Iterator[pa.RecordBatch]:
            while True:
                if not read_futures:
                    submit_read()
                if (batch := read_futures.popleft().result()) is None:
                    return
                yield batch

        def prefetch_until_sent(sent: Event) -> None:
            while not sent.wait(patience):
                if all(future.done() for future in list(read_futures)):
                    submit_read()

        with ThreadPoolExecutor(1) as reader, ThreadPoolExecutor(1) as watchdog:
            for result in func(iter_inputs()):
                watchdog.submit(prefetch_until_sent, sent := Event())
                try:
                    yield result
                finally:
                    sent.set()

    return wrapper


def map_batches(
    df: DataFrame, func: BatchFunction, schema: str | StructType
) -> DataFrame:
    """Apply `mapInArrow` with deadlock protection, for functions with large inputs or outputs.

    The session's Arrow batch size is capped at `BATCH_BYTES`, because both the JVM and the worker
    hold several off-heap copies of each batch.
    """
    spark = df.sparkSession
    parse_byte_size = (
        spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    )
    if parse_byte_size(spark.conf.get(_BATCH_BYTES_CONF_KEY)) > BATCH_BYTES:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, str(BATCH_BYTES))
    return df.mapInArrow(with_prefetch_on_stall(func), schema)
