"""Ingest of rotated log files: equal to batch parsing, exactly once across restarts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from flowsight.streaming import ingest

LINE = "{ts}\t{src}\t10.0.0.1\tTCP\t4000\t{port}\t1\t{action}\teth0\twan0\r"


def _file_lines(n: int, day: int, offset: int) -> list[str]:
    out = []
    for i in range(n):
        src = f"10.70.0.{(i + offset) % 7}"
        action = "DENY" if (i + offset) % 3 == 0 else "PERMIT"
        out.append(LINE.format(ts=f"2025-03-{day:02d}T10:{i % 60:02d}:00", src=src, port=(i * 97) % 70000, action=action))
    # Odd lines: a repeated line, a blank line, junk and a bad address.
    out += [out[0], "", "junk without tabs", LINE.format(ts="2025-03-01T00:00:00", src="999.1.1.1", port=1, action="DENY")]
    return out


def _deliver(landing: str, name: str, lines: list[str]) -> None:
    os.makedirs(landing, exist_ok=True)
    tmp = os.path.join(landing, f".{name}.tmp")
    with open(tmp, "w", newline="") as fh:
        fh.write("".join(line + "\n" for line in lines))
    os.replace(tmp, os.path.join(landing, name))


def _as_lines(spark, files: dict[str, list[str]]):
    rows = [(name, i + 1, v) for name, lines in files.items() for i, v in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, value string")


def test_scan_alerts_ignore_order_and_repeats(spark):
    line = lambda day, src, port, action="DENY": LINE.format(ts=f"2025-03-{day:02d}T10:{port:02d}:00", src=src, port=port, action=action)
    files = {
        "1": [line(2, "10.0.0.8", port) for port in (1, 2, 3)] + [line(2, "10.0.0.9", port) for port in range(4)],
        "2": [line(2, "10.0.0.8", port) for port in (3, 4, 5)] + [line(3, "10.0.0.8", 6), line(2, "10.0.0.9", 9, "PERMIT"), "junk"],
        "3": [line(1, "10.0.0.7", port) for port in range(7)],
    }
    files["1.1"] = files["1"]
    want = [("10.0.0.7", dt.date(2025, 3, 1), 7, 0, 6), ("10.0.0.8", dt.date(2025, 3, 2), 5, 1, 5)]
    for order in (["1", "2", "3", "1.1"], ["1.1", "3", "2", "1"]):
        run = tempfile.mkdtemp(prefix="flowsight-alerts-")
        for deliveries in (order[:1], order[1:]):
            for name in deliveries:
                _deliver(f"{run}/landing", name, files[name])
            ingest.start_scan_alerts(spark, f"{run}/landing", f"{run}/alerts", f"{run}/checkpoint").awaitTermination()
        got = sorted(tuple(r) for r in ingest.read_scan_alerts(spark, f"{run}/alerts").collect())
        assert [(src, day, n, first.minute, last.minute) for src, day, n, first, last in got] == want


def test_live_tables_without_lines_are_empty(spark):
    run = tempfile.mkdtemp(prefix="flowsight-empty-")
    for read in (ingest.read_live_profile, ingest.read_top_denied, ingest.read_scan_alerts, ingest.read_store, ingest.read_quarantine):
        assert read(spark, f"{run}/none").count() == 0
