import time

import pyarrow as pa
import pytest

from tablewright.llm.arrays import split_batches
from tablewright.llm.batches import with_prefetch_on_stall


def test_prefetches_input_in_order_when_consumer_stalls():
    consumed = []

    def source():
        for number in range(4):
            consumed.append(number)
            yield number

    results = with_prefetch_on_stall(
        lambda numbers: (2 * number for number in numbers), patience=0.01
    )(source())
    assert next(results) == 0
    deadline = time.monotonic() + 30
    while len(consumed) < 4 and time.monotonic() < deadline:
        time.sleep(0.01)
    assert len(consumed) == 4 and list(results) == [2, 4, 6]


def test_prefetch_propagates_read_errors():
    with pytest.raises(ZeroDivisionError):
        list(with_prefetch_on_stall(iter)(1 / number for number in (1, 0)))


def test_split_batches_limits_size_and_preserves_all_rows():
    texts = ["a" * 400, "b" * 400, "c" * 5000, "", "d"]
    batches = [
        batch["text"].to_pylist()
        for batch in split_batches([pa.record_batch({"text": texts})], limit=1100)
    ]
    assert batches == [texts[:2], texts[2:3], texts[3:]]
