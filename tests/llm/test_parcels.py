import numpy as np
import pyarrow as pa
import pytest

from tapewright.llm.parcels import (
    PACKET_SCHEMA,
    ShuffleRouter,
    as_records,
    unpack_records,
)


@pytest.mark.parametrize("parts, fan_out", [(1, 2), (7, 8), (11, 3)])
def test_all_records_reach_target_partition_in_order(spark, parts, fan_out):
    router = ShuffleRouter(parts, fan_out)
    record_dtype = np.dtype([("number", "<i8")])
    targets = np.random.default_rng(0).integers(parts, size=(5, 200))
    records = as_records(record_dtype, np.arange(200))
    packet_tables = [
        router.pack(sender_targets, records, sender)
        for sender, sender_targets in enumerate(targets)
    ]
    other_dtype_packets = router.pack(targets[0], np.zeros(200, np.uint8), 9)
    empty_packets = router.pack(targets[0, :0], records[:0], 8)
    packets_df = spark.createDataFrame(
        pa.concat_tables([*packet_tables, other_dtype_packets, empty_packets]),
        PACKET_SCHEMA,
    )

    def unpack_partition(packets: pa.Table) -> pa.Table:
        unpacked, batches = unpack_records(packets, record_dtype)
        partition_ids = np.full(len(unpacked), packets["part"][0].as_py())
        senders = np.repeat(batches["sender"], batches["records"])
        return pa.table(
            {"part": partition_ids, "sender": senders, "number": unpacked["number"]}
        )

    result_df = router.deliver(packets_df).applyInArrow(
        unpack_partition, "part long, sender int, number long"
    )
    actual = sorted(map(tuple, result_df.collect()), key=lambda row: row[:2])
    assert actual == sorted(
        (target, *index) for index, target in np.ndenumerate(targets)
    )


def test_packets_stay_large_with_millions_of_partitions():
    router = ShuffleRouter(12_000_000, 512)
    hashes = np.random.default_rng(0).integers(2**64, size=300_000, dtype=np.uint64)
    packets = router.pack(*router.route(hashes), sender=77)
    assert len(packets) <= 512 and np.median(packets["records"]) > 1000
    assert packets["part"].to_numpy().max() < router.parts


def test_first_hop_balances_load_across_partitions():
    router = ShuffleRouter(600, 512)
    load = np.zeros(600)
    for sender in range(600):
        packets = router.pack(np.arange(600), np.zeros(600, np.uint8), sender)
        load[packets["part"].to_numpy()] += packets["records"].to_numpy()
    assert load.max() <= 1.1 * load.mean()
