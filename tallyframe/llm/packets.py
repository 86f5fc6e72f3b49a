"""Shuffle the word spans of a corpus, roughly one per word, into buckets of bounded size.

Spans are serialised as *packets*: one row per sender and destination, with one binary block per field. A
sender with more destinations than spans would emit a row per span, so fan-out is capped at ``MAX_FAN_OUT``.
Larger bucket counts take several shuffle hops, each of which partitions by one more digit of the key.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod

from tallyframe.llm.arrays import from_binary, find_run_bounds, to_binary, to_lists
from tallyframe.llm.tasks import Batches, map_batches
from tallyframe.operators.sizing import get_shuffle_partitions

MAX_FAN_OUT = 512

# Packets are deserialised in chunks of about this many bytes.
_PIECE_BYTES = 2**22
_NUMBER_TYPES = {
    "names": np.uint64,
    "doc_ids": np.int64,
    "variants": np.int32,
    "starts": np.int32,
    "lengths": np.int32,
}
PACKET_SCHEMA = "bucket bigint, " + ", ".join(
    f"{field} binary" for field in [*_NUMBER_TYPES, "wordings"]
)


class Spans(NamedTuple):
    """Document spans, keyed by ``names``. ``variants`` distinguishes different texts that share an id."""

    names: np.ndarray
    doc_ids: np.ndarray
    variants: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    # Each span's words separated by single spaces, or empty if the text is not needed.
    wordings: pa.Array

    @classmethod
    def without_words(cls, *numbers: np.ndarray) -> "Spans":
        """Create spans with empty text from the given names, ids, variants, starts and lengths."""
        return cls(*numbers, pa.repeat(b"", len(numbers[0])))

    def take(self, indices: np.ndarray) -> "Spans":
        """Return the spans at the given indices."""
        return Spans(*(values.take(indices) for values in self))

    def followed_by(self, other: "Spans") -> "Spans":
        """Return these spans concatenated with ``other``."""
        numbers = map(np.concatenate, zip(self[:-1], other[:-1], strict=True))
        return Spans(*numbers, pa.concat_arrays([self.wordings, other.wordings]))


class Route(NamedTuple):
    """A multi-hop shuffle that routes each span to one of ``fan_out ** hops`` buckets by an unsigned key.

    Packets with a negative bucket are passed through and sort first in the output.
    """

    key_of: Callable[[Spans], np.ndarray]
    fan_out: int
    hops: int

    @classmethod
    def to(cls, min_buckets: int, key_func: Callable[[Spans], np.ndarray]) -> "Route":
        """Create the route with the fewest hops that reaches at least ``min_buckets`` buckets."""
        hops = max(math.ceil(math.log(min_buckets, MAX_FAN_OUT)), 1)
        return cls(key_func, math.ceil(min_buckets ** (1 / hops)), hops)

    def send(self, spans: Spans) -> pa.RecordBatch:
        """Pack the current task's spans into packets for the first hop."""
        return self._forward(spans, TaskContext.get().partitionId(), 1)

    def deliver(self, packets: DataFrame) -> DataFrame:
        """Shuffle sent packets to their final buckets, sorted by bucket within each partition."""
        for hop in range(1, self.hops):
            packets = map_batches(
                _partition_by_bucket(packets), partial(self._relay, hop), PACKET_SCHEMA
            )
        return _partition_by_bucket(packets)

    def _forward(
        self, spans: Spans, sender_ids: np.ndarray | int, hop: int
    ) -> pa.RecordBatch:
        """Pack spans for the given hop.

        Until the last hop, buckets are salted by sender group, so each receives about one sender's volume.
        """
        modulus = self.fan_out**hop
        digits = (self.key_of(spans) % np.uint64(modulus)).astype(np.int64)
        return pack_spans(
            spans,
            (
                digits
                if hop == self.hops
                else sender_ids // self.fan_out * modulus + digits
            ),
        )

    def _relay(self, hop: int, batches: Batches) -> Batches:
        for buckets, spans in unpack_spans(batches):
            passthrough = np.flatnonzero(buckets < 0)
            routed = np.flatnonzero(buckets >= 0)
            yield pack_spans(spans.take(passthrough), buckets[passthrough])
            yield self._forward(
                spans.take(routed), buckets[routed] // self.fan_out**hop, hop + 1
            )


def pack_spans(spans: Spans, buckets: np.ndarray) -> pa.RecordBatch:
    """Serialise spans into one packet per bucket, preserving their order within each bucket."""
    order = pc.sort_indices(buckets).to_numpy().astype(np.intp)
    bounds, (*numbers, texts) = find_run_bounds(buckets[order]), spans.take(order)
    fields = zip(_NUMBER_TYPES.items(), numbers, strict=True)
    blocks = {
        field: to_binary(values.astype(dtype, copy=False), bounds)
        for (field, dtype), values in fields
    }
    blocks["wordings"] = pc.binary_join(to_lists(texts, bounds), b"\n")
    return pa.record_batch({"bucket": buckets[order[bounds[:-1]]], **blocks})


def unpack_spans(packets: Batches) -> Iterator[tuple[np.ndarray, Spans]]:
    """Deserialise packets in chunks of bounded size, yielding each span's bucket along with the spans."""
    buffer = []
    for batch in packets:
        buffer.append(batch)
        if sum(buffered.nbytes for buffered in buffer) >= _PIECE_BYTES:
            yield _deserialize_packets(pa.concat_batches(buffer))
            buffer = []
    if buffer:
        yield _deserialize_packets(pa.concat_batches(buffer))


def _deserialize_packets(packets: pa.RecordBatch) -> tuple[np.ndarray, Spans]:
    numbers = (
        from_binary(packets[field], dtype)[0] for field, dtype in _NUMBER_TYPES.items()
    )
    texts = pc.split_pattern(packets["wordings"].cast(pa.binary()), b"\n")
    buckets = np.repeat(packets["bucket"].to_numpy(), texts.value_lengths())
    return buckets, Spans(*numbers, texts.flatten())


def _partition_by_bucket(packets: DataFrame) -> DataFrame:
    """Assign buckets to partitions round-robin, as hash partitioning would skew the load across tasks."""
    num_partitions = get_shuffle_partitions(packets.sparkSession)
    partitioned = packets.repartitionById(
        num_partitions, pmod("bucket", lit(num_partitions)).cast("int")
    )
    return partitioned.sortWithinPartitions("bucket")
