import zlib

import numpy as np
import plain

from seatplan.llm import resampling


def test_crc_of_joined_strings():
    left, right = [b"", b"a", b"abc " * 9, b"\xff" * 300], [b"x", b"", b"yz" * 700, b"\x00\x01"]
    crcs = lambda parts: np.array([zlib.crc32(p) for p in parts], np.uint32)
    joined = resampling.crc_of_joined(crcs(left), crcs(right), np.array([len(r) for r in right]))
    assert joined.tolist() == [zlib.crc32(a + b) for a, b in zip(left, right)]


def test_empty_tables(spark):
    none, one = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([(1, "a " * 30)], "doc_id long, text string")
    assert resampling.draw_like(none, one).collect() == []
    assert [r["rank"] for r in resampling.draw_like(one, none, percent=100).collect()] == [1]
