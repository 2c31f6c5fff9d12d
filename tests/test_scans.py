"""Scanner queries on planted flows, worked out by hand; the addresses are made up."""

import datetime as dt

from flowsight.operators import scans


def test_planted_scanners(spark):
    day = dt.datetime(2025, 3, 2)
    rows = [("scan", f"h{i}", 22, "DENY", day) for i in range(10)] + [("scan", "h1", 22, "PERMIT", day)]
    rows += [("even", f"h{i}", 22, a, day) for i in range(10) for a in ("DENY", "PERMIT")]
    rows += [("few", "h1", i, "DENY", None) for i in range(9)] + [(None, "h1", 1, "DENY", day)]
    flows = spark.createDataFrame(rows, "src_ip string, dst_ip string, dst_port int, action string, ts timestamp_ntz")
    for table, times in ((flows, 1), (flows.union(flows), 2)):
        assert [tuple(r) for r in scans.suspected_scanners(table).collect()] == [("scan", 11 * times, 10 * times, 10, 1, 10, 1, day, day)]
    fanout = {r.src_ip: tuple(r)[1:] for r in scans.source_destination_fanout(flows).collect()}
    assert fanout == {"scan": (day.date(), 10, 1, 11), "even": (day.date(), 10, 1, 20)}
